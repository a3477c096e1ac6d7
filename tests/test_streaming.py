"""Streaming results are independent of micro-batch boundaries, and restarts neither lose nor duplicate rows."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import collect_sorted_rows, settings, stop_on_purpose, write_csv_file
from wardbook.operators.sizing import create_small_dataframe
from wardbook.sources.stored_table import StoredTable
from wardbook.streaming import feeds, intake, registers, utilization
from wardbook.streaming.runs import run_changes


def read_landing_stream(spark, source_dir, table_name):
    feeds.start_landing(
        spark, str(source_dir), table_name, f"{source_dir}_landing", files_per_batch=1
    ).awaitTermination()
    return feeds.read_landed(
        spark, f"{source_dir}_landing", table_name, files_per_batch=1
    )


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Process one file per micro-batch, fail after the second is written but not yet checkpointed, then restart."""
    failed_batch_ids, start = [], feeds.start

    def start_with_one_failure(stream_df, write_batch, *args):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("stopped on purpose")

        return start(stream_df, write_then_fail, *args)

    def run(job, *static_dfs, **batches):
        for table_name, files in batches.items():
            for i, rows in enumerate(files):
                write_csv_file(tmp_path / table_name / f"{i}.csv", table_name, rows)
                os.utime(tmp_path / table_name / f"{i}.csv", (i + 1, i + 1))
        stream_dfs = [
            read_landing_stream(spark, tmp_path / table_name, table_name)
            for table_name in batches
        ]
        for module in (feeds, intake, utilization):
            monkeypatch.setattr(module, "start", start_with_one_failure)
        path = str(tmp_path / "stored")
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(*stream_dfs, *static_dfs, path).awaitTermination()
        job(*stream_dfs, *static_dfs, path).awaitTermination()
        return path

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run


@pytest.fixture
def patients(spark):
    return create_small_dataframe(
        spark, [("a", "F"), ("b", "female")], "patient_id string, gender string"
    )


def encounter(name, start="2020-01-31T10:00:00Z", **changes):
    defaults = {
        "patient_id": "a",
        "organization_id": "site",
        "payer_id": "aid",
        "encounter_class": "inpatient",
    }
    return {
        "encounter_id": name,
        "start_time": start,
        "stop_time": start,
        "total_claim_cost": "1.50",
        **defaults,
        **changes,
    }


def collect_rows_as_strings(df):
    return [
        tuple(None if value is None else str(value) for value in row)
        for row in collect_sorted_rows(df)
    ]


def test_bulk_duplicates_are_dropped_before_reaching_state_store(spark, tmp_path):
    write_csv_file(
        tmp_path / "feed" / "1.csv",
        "encounters",
        [encounter("again")] * 25_000 + [encounter("once")],
    )
    deduplicated_df = feeds.deduplicate_stream(
        read_landing_stream(spark, tmp_path / "feed", "encounters"), "encounter_id"
    )
    output_rows = []
    query = feeds.start(
        deduplicated_df,
        lambda batch_df, _: output_rows.extend(batch_df.collect()),
        str(tmp_path),
        interval=None,
    )
    query.awaitTermination()
    assert sorted(row.encounter_id for row in output_rows) == ["again", "once"]
    (state,) = query.lastProgress.stateOperators
    assert (
        state.operatorName,
        state.numRowsTotal,
        state.customMetrics["numDroppedDuplicateRows"],
    ) == ("dedupe", 2, 0)


def test_intake_routes_each_encounter_once(spark, replay, patients):
    payers_df = create_small_dataframe(
        spark,
        [("aid", "County Aid", "GOVERNMENT")],
        "payer_id string, payer_name string, ownership string",
    )
    valid = encounter("good")
    unmatched = encounter("stranger", patient_id=None, stop_time="soon")
    late = encounter("late", "2014-05-01T00:00:00Z", patient_id="b", payer_id="gone")
    invalid = [
        encounter("reversed", stop_time="2019-01-01T00:00:00Z"),
        encounter("refund", total_claim_cost="-1"),
    ]
    path = replay(
        intake.start_encounter_intake,
        patients,
        payers_df,
        encounters=[[valid, valid], [unmatched, late], [valid, *invalid]],
    )
    columns = ("encounter_id", "outcome", "sex", "pay_cat", "dsch_yr")
    assert collect_sorted_rows(intake.read_intake(spark, path).select(*columns)) == [
        ("good", "accepted", "F", "02", 2020),
        ("late", "accepted", "U", None, 2014),
    ]
    assert collect_sorted_rows(
        intake.read_intake(spark, path, intake.QUARANTINE).select(*columns)
    ) == [
        ("refund", "bad_charge", "F", "02", 2020),
        ("reversed", "bad_time", "F", "02", 2019),
        ("stranger", "unknown_patient", "U", "02", None),
    ]
    assert sorted(name for name in os.listdir(f"{path}/accepted") if "=" in name) == [
        "dsch_yr=2014",
        "dsch_yr=2020",
    ]


def test_monthly_totals_include_late_rows_and_exclude_duplicates(
    spark, replay, patients
):
    batches = [
        [
            encounter("first"),
            encounter(
                "february",
                "2020-02-01T00:00:00Z",
                patient_id="gone",
                total_claim_cost="?",
            ),
        ],
        [
            encounter("first"),
            encounter("second", total_claim_cost="-0.25"),
            encounter("visit", encounter_class="home"),
        ],
        [
            encounter("second", total_claim_cost="-0.25"),
            encounter("third"),
            encounter("nowhere", organization_id=None),
        ],
    ]
    path = replay(utilization.start_monthly_discharges, patients, encounters=batches)
    assert collect_rows_as_strings(
        utilization.monthly_discharges_table(spark, path).read()
    ) == [
        ("site", "2020-01-01", "F", "3", "2.75"),
        ("site", "2020-02-01", "U", "1", "0.00"),
    ]


def test_late_emergency_visit_merges_two_sessions(spark, replay):
    def make_visits(*timestamps):
        return [
            encounter(timestamp, f"2020-01-{timestamp}Z", encounter_class="emergency")
            for timestamp in timestamps
        ]

    batches = [
        make_visits(
            "03T00:00:00", "03T05:00:00", "08T00:00:00", "09T00:00:00", "20T00:00:00"
        ),
        make_visits("05T12:00:00", "12T00:00:00", "09T00:00:00"),
        make_visits("01T00:00:00", "22T23:59:59"),
    ]
    path = replay(utilization.start_emergency_returns, encounters=batches)
    assert collect_rows_as_strings(utilization.emergency_returns(spark, path)) == [
        ("a", "2020-01-01 00:00:00", "2020-01-09 00:00:00", "6"),
        ("a", "2020-01-20 00:00:00", "2020-01-22 23:59:59", "2"),
    ]


def test_keyed_state_handles_patient_skew_without_reading_stored_rows(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(2):
        timestamps = {
            f"{batch_id}-{i}": f"2020-01-{1 + i % 2 * 10 + batch_id:02d}T00:00:00Z"
            for i in range(12_000)
        }
        visits = [
            encounter(name, timestamp, encounter_class="emergency")
            for name, timestamp in timestamps.items()
        ]
        write_csv_file(tmp_path / "visits" / f"{batch_id}.csv", "encounters", visits)
        defaults = {"patient_id": "a", "description": "Preferred language"}
        observations = [
            {**defaults, "obs_time": timestamp, "obs_value": timestamp[:10]}
            for timestamp in timestamps.values()
        ]
        write_csv_file(
            tmp_path / "answers" / f"{batch_id}.csv", "observations", observations
        )
    sessions_path = str(tmp_path / "runs")
    languages_path = str(tmp_path / "languages")
    with monkeypatch.context() as patch, settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ):
        patch.setattr(StoredTable, "_rows", stop_on_purpose)
        visits = read_landing_stream(spark, tmp_path / "visits", "encounters")
        observations = read_landing_stream(spark, tmp_path / "answers", "observations")
        utilization.start_emergency_returns(visits, sessions_path).awaitTermination()
        registers.start_patient_language(
            observations, languages_path
        ).awaitTermination()
    assert collect_sorted_rows(
        utilization.emergency_returns(spark, sessions_path).select("visits")
    ) == [(12_000,), (12_000,)]
    languages_df = registers.patient_language_table(spark, languages_path).read()
    assert collect_sorted_rows(languages_df.drop("latest_time")) == [
        ("a", "2020-01-12", 4)
    ]


def test_lower_numbered_claim_line_replaces_principal_diagnosis(spark, replay):
    def make_claim_line(line_no, code, poa_flag=None, coverage_id="c"):
        key = {"line_no": line_no, "encounter_id": "e", "coverage_id": coverage_id}
        return {**key, "diagnosis_code": code, "present_on_admission": poa_flag}

    diagnosis_map_df = create_small_dataframe(
        spark,
        [(1, "1", "A1"), (2, " 2", " B2")],
        "line_no bigint, source_code string, icd_code string",
    )
    batches = [
        [make_claim_line(5, "1", "Y"), make_claim_line(6, "1", "N", "d")],
        [make_claim_line(3, "2"), make_claim_line(1, "unmapped")],
        [make_claim_line(9, "1", "W")],
    ]
    table = registers.principal_diagnosis_table(
        spark,
        replay(
            registers.start_principal_diagnosis, diagnosis_map_df, claim_lines=batches
        ),
    )
    assert collect_sorted_rows(table.read(before=1)) == [
        ("e", "c", 5, "A1", "Y", 1),
        ("e", "d", 6, "A1", "N", 1),
    ]
    assert collect_sorted_rows(table.read()) == [
        ("e", "c", 3, "B2", None, 3),
        ("e", "d", 6, "A1", "N", 1),
    ]


def test_delivery_join_is_independent_of_arrival_order(spark, replay):
    def make_procedure_lines(**codes):
        return [{"encounter_id": name, "code": code} for name, code in codes.items()]

    id_only_encounter = {"encounter_id": "late"}
    path = replay(
        registers.start_delivery_register,
        encounters=[
            [encounter("early"), encounter("other")],
            [encounter("early")],
            [id_only_encounter],
        ],
        procedure_lines=[
            make_procedure_lines(late="85548006", lost="11466000"),
            make_procedure_lines(early="66348005", other="1"),
            make_procedure_lines(early="11466000"),
        ],
    )
    table = registers.delivery_table(spark, path)
    assert collect_rows_as_strings(table.read(before=2)) == [
        ("early", "a", "site", "2020-01-31", "807")
    ]
    assert collect_rows_as_strings(table.read()) == [
        ("early", "a", "site", "2020-01-31", "788"),
        ("late", None, None, None, "768"),
    ]


def test_older_language_observation_does_not_overwrite_newer(spark, replay):
    def make_observations(*year_value_pairs):
        defaults = {"patient_id": "a", "description": "Preferred language"}
        return [
            {**defaults, "obs_time": f"{year}-01-01T00:00:00Z", "obs_value": value}
            for year, value in year_value_pairs
        ]

    batches = [
        make_observations((2021, "Spanish")),
        make_observations((2021, "Korean"), (2021, "Spanish")),
        make_observations((2015, "Farsi"), (0, "Hindi")),
    ]
    path = replay(registers.start_patient_language, observations=batches)
    languages_df = registers.patient_language_table(spark, path).read()
    assert collect_rows_as_strings(languages_df) == [
        ("a", "Korean", "2021-01-01 00:00:00", "3")
    ]
    assert all(spark.conf.get(name, None) is None for name in feeds.STATE_SETTINGS)


def get_partition_file_counts(path):
    return {
        len(list(partition_dir.glob("part-*")))
        for partition_dir in Path(path).glob("*/piece=*")
    }


def test_delivery_batch_writes_one_file_per_partition(spark, replay):
    encounter_ids = [f"e{i}" for i in range(40)]
    births = [
        {"encounter_id": encounter_id, "code": "66348005"}
        for encounter_id in encounter_ids
    ]
    visits = list(map(encounter, encounter_ids))
    path = replay(
        registers.start_delivery_register,
        encounters=[visits],
        procedure_lines=[births[:30], births[30:]],
    )
    assert registers.delivery_table(
        spark, path
    ).read().count() == 40 and get_partition_file_counts(path) == {1}


def test_patients_in_same_key_group_have_separate_sessions(spark, replay, monkeypatch):
    def make_visits(**day_by_patient):
        make_emergency_visit = partial(encounter, encounter_class="emergency")
        return [
            make_emergency_visit(
                patient_id + day, f"2020-01-{day}T00:00:00Z", patient_id=patient_id
            )
            for patient_id, day in day_by_patient.items()
        ]

    monkeypatch.setattr(utilization, "run_changes", partial(run_changes, key_groups=1))
    batches = [
        make_visits(a="05", b="05", c="05"),
        make_visits(a="01", b="20"),
        make_visits(a="03", c="06"),
    ]
    path = replay(utilization.start_emergency_returns, encounters=batches)
    assert collect_rows_as_strings(
        utilization.emergency_runs_table(spark, path).read()
    ) == [
        ("a", "2020-01-01 00:00:00", "2020-01-05 00:00:00", "3"),
        ("b", "2020-01-05 00:00:00", "2020-01-05 00:00:00", "1"),
        ("b", "2020-01-20 00:00:00", "2020-01-20 00:00:00", "1"),
        ("c", "2020-01-05 00:00:00", "2020-01-06 00:00:00", "2"),
    ]


def test_language_batch_writes_one_file_per_partition(spark, replay):
    defaults = {
        "description": "Preferred language",
        "obs_time": "2020-01-01T00:00:00Z",
        "obs_value": "Farsi",
    }
    observations = [{**defaults, "patient_id": f"p{i}"} for i in range(40)]
    path = replay(
        registers.start_patient_language, observations=[observations, observations]
    )
    assert registers.patient_language_table(
        spark, path
    ).read().count() == 40 and get_partition_file_counts(path) == {1}


def test_diagnosis_batch_writes_one_file_per_partition(spark, replay):
    diagnosis_map_df = create_small_dataframe(
        spark, [(1, "1", "A1")], "line_no bigint, source_code string, icd_code string"
    )
    claim_lines = [
        {"line_no": i, "encounter_id": i % 40, "coverage_id": "c", "diagnosis_code": 1}
        for i in range(80)
    ]
    path = replay(
        registers.start_principal_diagnosis,
        diagnosis_map_df,
        claim_lines=[claim_lines[40:], claim_lines[:40]],
    )
    assert registers.principal_diagnosis_table(
        spark, path
    ).read().count() == 40 and get_partition_file_counts(path) == {1}


def test_diagnosis_update_uses_single_state_store_lookup(spark, tmp_path):
    diagnosis_map_df = create_small_dataframe(
        spark, [(1, "1", "A1")], "line_no bigint, source_code string, icd_code string"
    )
    claim_lines = [
        {"encounter_id": i, "coverage_id": "c", "diagnosis_code": 1} for i in range(40)
    ]
    write_csv_file(tmp_path / "feed" / "1.csv", "claim_lines", claim_lines)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        stream_df = read_landing_stream(spark, tmp_path / "feed", "claim_lines")
        query = registers.start_principal_diagnosis(
            stream_df, diagnosis_map_df, str(tmp_path / "stored")
        )
        query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    # Tracking numRowsTotal requires a second lookup, so it stays 0 even though all rows are stored.
    assert (state.numRowsUpdated, state.numRowsTotal) == (40, 0)
    assert (
        registers.principal_diagnosis_table(spark, str(tmp_path / "stored"))
        .read()
        .count()
        == 40
    )
    assert all(spark.conf.get(name, None) is None for name in feeds.UPSERT_SETTINGS)
