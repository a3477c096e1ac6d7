"""Tests for jobs that load and update stored tables: ingestion, coverage runs and late-arriving claims."""

import csv

from pyspark.sql import functions as F
from tests.support import assert_same_rows, collect_sorted_rows, write_csv_file
from wardbook.jobs import JOBS
from wardbook.plans.coverages import coverage_table, merge_export_runs
from wardbook.plans.ingest import ingest_extracts
from wardbook.plans.late_claims import (
    abstract_table,
    merge_claim_lines,
    store_abstract_rows,
)
from wardbook.sources.extracts import open_extracts


def test_coverage_merge_is_order_independent_and_idempotent(
    spark, awkward_rows, tmp_path
):
    lines = sorted(awkward_rows["coverages"], key=lambda row: row["line_no"])
    for name, rows in {
        "new": lines[150:],
        "odd": lines[1:150:2],
        "even": lines[:150:2],
        "copy": lines[150:],
    }.items():
        write_csv_file(tmp_path / name / "coverages.csv", "coverages", rows)
    path = str(tmp_path / "table")
    merge_export_runs(spark, [str(tmp_path / "new"), str(tmp_path / "odd")], path)
    merged_df = merge_export_runs(
        spark, [str(tmp_path / name) for name in ("odd", "copy", "even")], path
    )

    latest_by_id = {row["coverage_id"]: row for row in lines}
    expected = [
        (
            *map(row.get, merged_df.columns[:-1]),
            sum(line["coverage_id"] == key for line in lines),
        )
        for key, row in latest_by_id.items()
    ]
    assert_same_rows(collect_sorted_rows(merged_df), expected)
    assert len(coverage_table(spark, path).versions()) == 3


def test_late_claims_merge_matches_full_load_and_is_idempotent(
    spark, awkward, tmp_path
):
    tables = open_extracts(spark, awkward)
    merged_table, full_load_table = (
        abstract_table(spark, str(tmp_path / name)) for name in ("merged", "at_once")
    )
    is_late = F.hash("line_no") % 3 == 0
    store_abstract_rows(full_load_table, tables, tables.claim_lines)
    store_abstract_rows(merged_table, tables, tables.claim_lines.where(~is_late))
    for _ in range(2):
        merge_claim_lines(
            merged_table, tables.claim_lines.where(is_late), tables.diagnosis_map
        )
        assert collect_sorted_rows(merged_table.read()) == collect_sorted_rows(
            full_load_table.read()
        )
    reader = spark.read.schema(merged_table.schema)
    change_counts = [
        reader.parquet(f"{merged_table.path}/{version.folder}").count()
        for version in merged_table.versions()
    ]
    assert 0 < change_counts[1] < change_counts[0] and change_counts[2] == 0


def test_late_claims_rerun_writes_same_report(spark, awkward, tmp_path):
    first_run, second_run = (
        collect_sorted_rows(
            JOBS["abstract_late_claims_merge"](spark, awkward, str(tmp_path))
        )
        for _ in range(2)
    )
    assert (
        first_run
        == second_run
        == collect_sorted_rows(spark.read.parquet(str(tmp_path / "late_claim_changes")))
    )
    assert {row[2] for row in second_run} == {
        "inserted",
        "updated",
        "deleted",
        "unchanged",
    }
