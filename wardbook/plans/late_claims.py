"""Incrementally merge late-arriving claims into stored abstract rows, without rereading earlier claims.

Each row stores the line numbers and codes of its diagnosis slots. The merge is a set union truncated
to 25 entries, so it is idempotent and independent of the order in which lines arrive.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.parsing import mixed_form_date
from wardbook.layouts import SLOTS
from wardbook.operators.joins import join_dimension
from wardbook.operators.sizing import materialize_if_large
from wardbook.operators.slots import collect_slot_arrays
from wardbook.plans.abstracts import select_abstract_visits, expand_by_coverage
from wardbook.plans.diagnoses import (
    ABSTRACT_KEY,
    COVERAGE_KEY,
    mapped_diagnoses,
    with_reason_diagnosis,
)
from wardbook.plans.encounters import ENCOUNTER_KEY
from wardbook.plans.options import AbstractOptions
from wardbook.sources.extracts import Extracts, Source, open_extracts, write_table
from wardbook.sources.scratch import resolve_output_folder
from wardbook.sources.stored_table import (
    DELETED_COLUMN,
    StoredTable,
    compute_fingerprint,
)

_SCHEMA = (
    "encounter_id string, coverage_id string, diag_p string, diagnosis_count int, "
    "slots array<struct<line_no: bigint, icd_code: string>>"
)


def abstract_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the stored table of abstract rows, with their principal diagnosis and diagnosis count."""
    return StoredTable(spark, path, _SCHEMA, ABSTRACT_KEY)


def store_abstract_rows(
    table: StoredTable, extracts: Extracts, claim_lines: DataFrame
) -> int:
    """Write the initial table version from all inpatient encounters and the given claim lines."""
    visits = with_reason_diagnosis(
        select_abstract_visits(extracts, AbstractOptions()), extracts
    )
    abstracts = _with_summary(
        expand_by_coverage(
            visits, _build_diagnosis_slots(claim_lines, extracts.diagnosis_map)
        )
    )
    return table.upsert(
        abstracts.withColumn("diag_p", F.coalesce("diag_p", "reason_icd")), version=0
    )


def merge_claim_lines(
    table: StoredTable,
    claim_lines: DataFrame,
    diagnosis_map: DataFrame,
    label: str | None = None,
) -> int:
    """Merge claim lines into the table as one new version containing only the changed rows.

    The first claim for a coverage inserts a row and deletes the encounter's null-coverage row.
    Lines for encounters that aren't in the table are ignored.
    """
    late_slots = _build_diagnosis_slots(claim_lines, diagnosis_map)
    existing_rows = materialize_if_large(
        _filter_to_matching_encounters(table.read(), late_slots)
    )
    late_slots = _filter_to_matching_encounters(late_slots, existing_rows)
    joined = late_slots.join(
        existing_rows.select(*ABSTRACT_KEY, F.col("slots").alias("old")),
        ABSTRACT_KEY,
        "left",
    )
    merged_slots = F.slice(
        F.sort_array(F.array_union("slots", F.coalesce("old", "slots"))), 1, SLOTS
    )
    upserts = _with_summary(joined.withColumn("slots", merged_slots)).where(
        ~F.col("slots").eqNullSafe(F.col("old"))
    )
    deletes = existing_rows.where(F.col(COVERAGE_KEY).isNull()).withColumn(
        DELETED_COLUMN, F.lit(True)
    )
    return table.upsert(
        upserts.drop("old")
        .withColumn(DELETED_COLUMN, F.lit(False))
        .unionByName(deletes),
        label=label,
    )


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every key in either version with its ``change_kind`` and its values from ``after``."""
    key = F.struct(*ABSTRACT_KEY).alias("key")
    values = F.struct("diag_p", "diagnosis_count")
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    joined = before.select(key, values.alias("old")).join(
        after.select(key, values.alias("new")), "key", "full"
    )
    return joined.select("key.*", change_kind.alias("change_kind"), "new.*")


def abstract_late_claims_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    closed_on: date = date(2023, 1, 1),
) -> DataFrame:
    """Merge late claims and report whether each abstract row was inserted, updated, deleted or unchanged.

    The initial load uses claim lines received before ``closed_on``. The remaining lines are then merged,
    including those without a parseable received date. The report is written to ``output/late_claim_changes``.
    A rerun with the same output folder skips completed steps and produces the same report.
    """
    extracts = open_extracts(spark, source)
    output_folder = resolve_output_folder(spark, output)
    table = abstract_table(spark, f"{output_folder}/abstract_rows")
    is_on_time = F.coalesce(
        mixed_form_date("received_date") < F.lit(closed_on), F.lit(False)
    )
    if not table.versions():
        store_abstract_rows(table, extracts, extracts.claim_lines.where(is_on_time))
    late_lines = extracts.claim_lines.where(~is_on_time)
    fingerprint = compute_fingerprint(late_lines)
    matching_versions = [
        version.number for version in table.versions() if version.label == fingerprint
    ]
    merge_version = (
        matching_versions[0]
        if matching_versions
        else merge_claim_lines(table, late_lines, extracts.diagnosis_map, fingerprint)
    )
    report = compare_versions(
        table.read(before=merge_version), table.read(before=merge_version + 1)
    )
    return write_table(report, f"{output_folder}/late_claim_changes")


def _build_diagnosis_slots(
    claim_lines: DataFrame, diagnosis_map: DataFrame
) -> DataFrame:
    diagnoses = mapped_diagnoses(claim_lines, diagnosis_map)
    slots = collect_slot_arrays(
        diagnoses,
        ABSTRACT_KEY,
        ["line_no"],
        SLOTS,
        slots=F.struct("line_no", "icd_code"),
    )
    return materialize_if_large(slots)


def _filter_to_matching_encounters(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    return join_dimension(
        df,
        reference_df.select(ENCOUNTER_KEY).distinct(),
        ENCOUNTER_KEY,
        "left_semi",
        spread_by=COVERAGE_KEY,
    )


def _with_summary(df: DataFrame) -> DataFrame:
    diagnosis_count = F.coalesce(F.array_size("slots"), F.lit(0))
    return df.withColumns(
        {"diag_p": F.get("slots", 0)["icd_code"], "diagnosis_count": diagnosis_count}
    )
