"""Map claim line diagnoses to ICD reporting codes, in 25 slots per encounter and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.layouts import SLOTS
from wardbook.operators.joins import latest_per_key, join_dimension
from wardbook.operators.slots import (
    first_n_per_group,
    concat_ordered_entries,
    collect_slot_arrays,
)
from wardbook.plans.encounters import ENCOUNTER_KEY, join_encounter_dimension
from wardbook.sources.extracts import Extracts, Source, open_extracts

COVERAGE_KEY = "coverage_id"

# The grain of an abstract is one row per encounter and billed coverage.
ABSTRACT_KEY = [ENCOUNTER_KEY, COVERAGE_KEY]


def clean_diagnosis_map(diagnosis_map: DataFrame) -> DataFrame:
    """Trim leading spaces from the codes in the diagnosis map, and convert empty ICD codes to null."""
    return diagnosis_map.select(
        "line_no",
        F.ltrim("source_code").alias("diagnosis_code"),
        F.nullif(F.ltrim("icd_code"), F.lit("")).alias("icd_code"),
    )


def current_diagnosis_map(diagnosis_map: DataFrame) -> DataFrame:
    """Return the latest ``icd_code`` for each ``diagnosis_code``. A null on the latest line removes the mapping."""
    latest = latest_per_key(
        clean_diagnosis_map(diagnosis_map), ["diagnosis_code"], "line_no"
    )
    return latest.where(F.col("icd_code").isNotNull()).drop("line_no")


def billed_lines(claim_lines: DataFrame) -> DataFrame:
    """Return the claim lines with non-null encounter and coverage keys."""
    return claim_lines.where(
        F.col(ENCOUNTER_KEY).isNotNull() & F.col(COVERAGE_KEY).isNotNull()
    )


def mapped_diagnoses(claim_lines: DataFrame, diagnosis_map: DataFrame) -> DataFrame:
    """Return the billed lines whose diagnosis is mapped, with its ICD code and present-on-admission (POA) flag."""
    lines = join_dimension(
        billed_lines(claim_lines),
        current_diagnosis_map(diagnosis_map),
        "diagnosis_code",
        "inner",
        spread_by="line_no",
    )
    return lines.select(
        *ABSTRACT_KEY, "line_no", "icd_code", F.col("present_on_admission").alias("poa")
    )


def diagnosis_arrays(tables: Extracts, slots: int = SLOTS) -> DataFrame:
    """Collect the first ``slots`` mapped lines of each encounter and coverage into the ``diagnoses`` array."""
    lines = mapped_diagnoses(tables.claim_lines, tables.diagnosis_map)
    return collect_slot_arrays(
        lines, ABSTRACT_KEY, ["line_no"], slots, diagnoses=F.struct("icd_code", "poa")
    )


def diagnosis_lists(claim_lines: DataFrame, diagnosis_map: DataFrame) -> DataFrame:
    """Return all mapped codes and POA flags of each encounter and coverage, as two aligned lists."""
    entries = {"diagnosis_codes": F.col("icd_code"), "poa_flags": F.col("poa")}
    return concat_ordered_entries(
        mapped_diagnoses(claim_lines, diagnosis_map), ABSTRACT_KEY, "line_no", entries
    )


def with_reason_diagnosis(visits: DataFrame, tables: Extracts) -> DataFrame:
    """Add ``reason_icd``: the ICD code of the encounter's reason, or an empty string if it is unmapped."""
    reason_map = current_diagnosis_map(tables.diagnosis_map).toDF(
        "reason_code", "reason_icd"
    )
    return join_encounter_dimension(visits, tables, reason_map, "reason_code").fillna(
        {"reason_icd": ""}
    )


def with_principal_diagnosis(rows: DataFrame) -> DataFrame:
    """Add ``diag_p`` and ``poa_p`` from the first billed diagnosis; ``diag_p`` falls back to the encounter's reason."""
    first_diagnosis = F.get("diagnoses", 0)
    return rows.withColumns(
        {
            "diag_p": F.coalesce(first_diagnosis["icd_code"], "reason_icd"),
            "poa_p": first_diagnosis["poa"],
        }
    )


def diagnosis_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row for each of the first 25 mapped claim lines of an encounter and coverage.

    Slot 0 is the principal diagnosis. Unmapped lines are skipped; duplicate codes each occupy a slot.
    """
    tables = open_extracts(spark, source)
    lines = mapped_diagnoses(tables.claim_lines, tables.diagnosis_map)
    return first_n_per_group(lines, ABSTRACT_KEY, ["line_no"], SLOTS).select(
        *ABSTRACT_KEY, "slot", "icd_code", "poa"
    )
