"""Tests for CSV I/O, loading extracts, importing exported data and maintaining stored tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_csv_folder,
    collect_sorted_rows,
    settings,
    write_csv_file,
)
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.encounters import distinct_encounters, encounter_dates_charges
from wardbook.plans.options import InclusiveRange
from wardbook.sources import scratch
from wardbook.sources.delimited import read_csv, write_csv
from wardbook.sources.extracts import open_extracts, open_folders
from wardbook.sources.files import check_no_input_overlap
from wardbook.sources.schemas import SCHEMAS
from wardbook.sources.stored_table import StoredTable, TableVersion

GAZETTEER_SCHEMA = SCHEMAS["gazetteer"]
EDGE_CASE_STRINGS = [
    "007",
    " padded ",
    " ",
    "NA",
    "null",
    'say "hi", twice',
    '"',
    "back\\",
    "安居😀",
    "#1",
    "a\nb",
    "a\r\nb",
    "a\rb",
]


def test_csv_round_trips_strings_and_writes_empty_fields(spark, tmp_path):
    write_csv(
        create_small_dataframe(
            spark,
            [(value, "", None) for value in EDGE_CASE_STRINGS],
            GAZETTEER_SCHEMA.toDDL(),
        ),
        str(tmp_path / "out"),
    )
    assert read_csv_folder(tmp_path / "out") == (
        GAZETTEER_SCHEMA.names,
        [[value, "", ""] for value in EDGE_CASE_STRINGS],
    )
    assert "007,,\n" in "".join(path.read_text() for path in tmp_path.glob("out/*.csv"))
    assert_same_rows(
        collect_sorted_rows(read_csv(spark, str(tmp_path / "out"), GAZETTEER_SCHEMA)),
        [(value, None, None) for value in EDGE_CASE_STRINGS],
    )


def test_write_csv_overwrites_only_its_own_output(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="wasn't written by this library"):
        write_csv(spark.range(1), str(tmp_path / "theirs"))
    assert (tmp_path / "theirs" / "notes.txt").read_text() == "keep"

    with pytest.raises(Exception, match="stopped"):
        write_csv(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
            str(tmp_path / "ours"),
        )
    write_csv(spark.range(1), str(tmp_path / "ours"))
    assert read_csv_folder(tmp_path / "ours") == (["id"], [["0"]])


def test_multiline_parsing_is_independent_of_file_layout(spark, tmp_path):
    # The text after the embedded newline looks like a valid record on its own.
    places = [
        {"city": str(i), "county_code": "note\nBP 120, HR 80, ok"} for i in range(600)
    ]
    write_csv_file(tmp_path / "one.csv", "gazetteer", places)
    for i, place in enumerate(places):
        write_csv_file(
            tmp_path / "many" / f"run={i % 3}" / f"{i}.csv", "gazetteer", [place]
        )
    expected = [(place["city"], None, place["county_code"]) for place in places]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        for path in ("one.csv", "many", "many/run=*"):
            assert_same_rows(
                collect_sorted_rows(
                    read_csv(spark, f"{tmp_path}/{path}", GAZETTEER_SCHEMA)
                ),
                expected,
            )


def test_rejects_output_path_overlapping_input(spark, tmp_path):
    write_csv_file(
        tmp_path / "in" / "payers" / "deep" / "part.csv", "payers", [{"payer_id": "a"}]
    )
    payers_df = open_extracts(spark, tmp_path / "in").payers
    for output in ("in", "in/payers", "in/payers/deep"):
        with pytest.raises(FileExistsError, match="also the input"):
            check_no_input_overlap(payers_df, f"{tmp_path}/{output}")
    check_no_input_overlap(payers_df, f"{tmp_path}/in/payers.parquet")


def test_csv_file_is_split_across_partitions(spark, tmp_path):
    places = [{"city": f'"City", {i}', "county_code": "01"} for i in range(2_000)]
    write_csv_file(tmp_path / "gazetteer.csv", "gazetteer", places)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = open_folders(spark, [str(tmp_path)]).gazetteer
        assert df.select(F.spark_partition_id()).distinct().count() > 3
        assert_same_rows(
            collect_sorted_rows(df), [(place["city"], None, "01") for place in places]
        )


@pytest.mark.parametrize(
    "content",
    [
        "city,county_code,county\na,b,c\n",
        "city,county\na,b\n",
        "CITY,county,county_code\na,b,c\n",
        "city,county,county_code\na,b,c\na,b\n",
    ],
    ids=["swapped columns", "missing column", "other letter case", "short record"],
)
def test_rejects_file_with_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "right.csv").write_text("city,county,county_code\n" + "a,b,c\n" * 9)
    (tmp_path / "wrong.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), GAZETTEER_SCHEMA).select("city").collect()


def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "places.csv").write_bytes(
        "city,county,county_code\r\nCañón,Kern,15\r\n".encode("utf-8-sig")
    )
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "places.csv"), GAZETTEER_SCHEMA)
    ) == [("Cañón", "Kern", "15")]


def test_unions_tables_from_multiple_directories(spark, tmp_path):
    write_csv_file(tmp_path / "first" / "payers.csv", "payers", [{"payer_id": "a"}])
    write_csv_file(
        tmp_path / "second" / "payers" / "part.csv", "payers", [{"payer_id": "b"}]
    )
    tables = open_folders(
        spark, [str(tmp_path / name) for name in ("first", "second", "third")]
    )
    assert collect_sorted_rows(tables.payers.select("payer_id")) == [("a",), ("b",)]
    assert collect_sorted_rows(
        open_extracts(spark, tmp_path / "*").payers
    ) == collect_sorted_rows(tables.payers)
    with pytest.raises(FileNotFoundError, match="patients"):
        tables.table("patients")


def test_jobs_accept_dataframes_instead_of_input_directory(spark, awkward):
    input_dfs = {"encounters": spark.read.parquet(f"{awkward}/encounters.parquet")}
    assert collect_sorted_rows(
        encounter_dates_charges(spark, input_dfs)
    ) == collect_sorted_rows(encounter_dates_charges(spark, awkward))


def test_pushes_down_class_and_year_filters_and_prunes_columns(spark, awkward):
    encounters_df = distinct_encounters(
        open_extracts(spark, awkward).encounters,
        "inpatient",
        InclusiveRange(2020, 2021),
    )
    plan = get_physical_plan(encounters_df.select("encounter_id", "stop_day"))
    assert (
        "EqualTo(encounter_class,inpatient)" in plan
        and "GreaterThanOrEqual(stop_time,2020-01-01" in plan
    )
    assert (
        "ReadSchema: struct<encounter_id:string,stop_time:string,encounter_class:string>"
        in plan
    )


def test_materialize_writes_to_shared_directory(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and all(
        scratch.shared_folder(spark).removeprefix("file:") in path for path in paths
    )


@pytest.fixture
def without_checkpoint_folder(spark, monkeypatch):
    checkpoint_dirs = [None]
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.wardbook.test.unset")
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)


def test_local_session_creates_and_reuses_scratch_directory(
    spark, without_checkpoint_folder
):
    scratch_dir = scratch.shared_folder(spark)
    assert Path(scratch_dir).is_dir() and scratch.shared_folder(spark) == scratch_dir


def test_cluster_never_falls_back_to_local_directory(
    spark, without_checkpoint_folder, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.new_scratch_path(spark)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark,
        str(tmp_path / "table"),
        "key string, value int",
        ["key"],
        pieces_per_partition=2,
    )


def create_changes_df(spark, *rows):
    return create_small_dataframe(
        spark,
        [(key, value, value is None) for key, value in rows],
        "key string, value int, is_deleted boolean",
    )


def test_stored_table_applies_changes_in_order(spark, table):
    assert collect_sorted_rows(table.read()) == []
    batches = [
        [("a", 1), (None, 2)],
        [("a", 3), ("b", 4)],
        [(None, None)],
        [("b", None), ("c", 5)],
        [("b", 6)],
    ]
    expected, snapshots = {}, []
    for batch in batches:
        table.upsert(create_changes_df(spark, *batch))
        expected = {
            key: value
            for key, value in (expected | dict(batch)).items()
            if value is not None
        }
        snapshots.append(expected)
        assert dict(collect_sorted_rows(table.read())) == expected
    assert dict(collect_sorted_rows(table.read(before=2))) == snapshots[1]


def test_only_affected_partitions_are_read_and_rewritten(spark, table):
    table.upsert(create_changes_df(spark, *((f"key{i}", 0) for i in range(100))))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        for value in (1, None, 3, 4):
            table.upsert(create_changes_df(spark, ("key7", value)))
    partition_dirs = [
        [path.name for path in Path(table.path, version.folder).glob("piece=*")]
        for version in table.versions()
    ]
    partition_prefix = partition_dirs[1][0].removesuffix("changes")
    assert len(partition_dirs[0]) == 8 and partition_dirs[1:] == [
        [partition_prefix + kind] for kind in ("changes", "full", "changes", "full")
    ]
    matching_df = table.read_matching(create_changes_df(spark, ("key7", 0)), before=4)
    assert collect_sorted_rows(matching_df) == [("key7", 3)] and [
        partition_prefix in path for path in matching_df.inputFiles()
    ] == [True, True]
    assert table.read().count() == 100 and table.read(before=3).count() == 99


def test_partition_stays_empty_after_all_rows_are_deleted(spark, table):
    for batch in ([("a", 1)], [("a", None)], [], []):
        table.upsert(create_changes_df(spark, *batch))
    assert collect_sorted_rows(table.read()) == []


def test_failed_upsert_preserves_previous_version_and_can_be_retried(spark, table):
    table.upsert(create_changes_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(9).selectExpr(
                "string(id) AS key", "if(id = 8, raise_error('lost'), id) AS value"
            )
        )
    # Simulate a crash between writing the last data file and the commit marker.
    uncommitted_path = f"{table.path}/{TableVersion(1, 8).folder}/piece=0-full"
    create_changes_df(spark, ("c", 3)).withColumn(
        "_version", F.lit(1).cast("long")
    ).write.parquet(uncommitted_path)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert table.upsert(create_changes_df(spark, ("b", 2))) == 1
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_versions_commit_when_success_markers_are_disabled(spark, table):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        table.upsert(create_changes_df(spark, ("a", 1)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_only_latest_version_can_be_overwritten(spark, table):
    for version, key in ((0, "a"), (1, "b"), (1, "c")):
        table.upsert(create_changes_df(spark, (key, 1)), version=version)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("c", 1)]
    with pytest.raises(ValueError, match="already at version 1"):
        table.upsert(create_changes_df(spark, ("d", 1)), version=0)
