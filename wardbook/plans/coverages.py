"""Resolve the latest record of each insurance coverage, from a single table or from incremental export runs."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.parsing import valid_date
from wardbook.operators.joins import latest_per_key
from wardbook.operators.sizing import materialize_if_large
from wardbook.plans.diagnoses import COVERAGE_KEY
from wardbook.sources.delimited import read_csv
from wardbook.sources.schemas import EXTRACT_SCHEMAS
from wardbook.sources.stored_table import StoredTable, compute_fingerprint

log = logging.getLogger(__name__)

_COVERAGE_LINE_COLUMNS = (
    "line_no",
    "patient_id",
    "plan_type",
    "coverage_status",
    "start_date",
    "end_date",
    "payer_id",
)
_TABLE_SCHEMA = (
    "coverage_id string, line_no bigint, patient_id string, plan_type string, coverage_status string, "
    "start_date string, end_date string, payer_id string, statements bigint"
)


def current_coverages(coverages: DataFrame) -> DataFrame:
    """Return the latest line of each coverage, which supersedes all earlier ones."""
    return latest_per_key(coverages, [COVERAGE_KEY], "line_no")


def coverage_periods(coverages: DataFrame) -> DataFrame:
    """Return patients' valid coverage periods. Both dates are inclusive; ``last_day`` is null if open-ended."""
    periods = current_coverages(coverages).withColumns(
        {"first_day": valid_date("start_date"), "last_day": valid_date("end_date")}
    )
    has_valid_end = F.col("end_date").isNull() | (
        F.col("last_day") >= F.col("first_day")
    )
    valid_periods = periods.where(
        F.col("patient_id").isNotNull() & F.col("first_day").isNotNull() & has_valid_end
    )
    return valid_periods.select("patient_id", "payer_id", "first_day", "last_day")


def coverage_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the stored table that ``merge_export_runs`` maintains."""
    return StoredTable(spark, path, _TABLE_SCHEMA, [COVERAGE_KEY])


def merge_export_run(table: StoredTable, export_run: DataFrame) -> bool:
    """Upsert one export run of coverage lines. Return False, and change nothing, if it was already merged.

    A run is identified by a fingerprint of its line numbers rather than by its folder, and that fingerprint
    is committed together with its rows. An older line never overwrites a newer one, so runs can be merged
    in any order.
    """
    export_run = materialize_if_large(
        export_run.select(COVERAGE_KEY, *_COVERAGE_LINE_COLUMNS)
    )
    fingerprint = compute_fingerprint(export_run)
    if any(version.label == fingerprint for version in table.versions()):
        return False
    latest_values = [
        F.max_by(name, "line_no").alias(name) for name in _COVERAGE_LINE_COLUMNS
    ]
    merged = (
        table.read_matching(export_run)
        .unionByName(export_run.withColumn("statements", F.lit(1)))
        .groupBy(COVERAGE_KEY)
        .agg(*latest_values, F.sum("statements").alias("statements"))
    )
    table.upsert(merged, label=fingerprint)
    return True


def merge_export_runs(
    spark: SparkSession, run_folders: Iterable[str], table_path: str
) -> DataFrame:
    """Merge CSV export runs of the coverage file into a stored table, and return that table.

    The table holds the raw values of each coverage's highest-numbered line, and its line count in
    ``statements``. To resume after an interruption, call this again with the same folders.
    """
    table = coverage_table(spark, table_path)
    for folder in run_folders:
        was_merged = merge_export_run(
            table, read_csv(spark, folder, EXTRACT_SCHEMAS["coverages"])
        )
        log.info("%s: %s", folder, "merged" if was_merged else "already merged")
    return table.read()
