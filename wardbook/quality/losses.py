"""Data loss audits for the layouts: values truncated to a field's width, and entries that overflow the 25 slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.layouts import SLOTS, SUBMISSION, Layout
from wardbook.operators.joins import join_dimension
from wardbook.operators.slots import first_n_per_group
from wardbook.plans.abstracts import build_submission_rows
from wardbook.plans.diagnoses import ABSTRACT_KEY, COVERAGE_KEY, mapped_diagnoses
from wardbook.plans.encounters import ENCOUNTER_KEY
from wardbook.plans.options import AbstractOptions
from wardbook.plans.workbook import data_dictionary
from wardbook.sources.extracts import Source, open_extracts
from wardbook.sources.scratch import materialize


def compute_truncation_by_field(df: DataFrame, layout: Layout) -> DataFrame:
    """Return each field of ``layout`` with its position, width, and counts of truncated values and lost characters."""
    excess_lengths = layout.texts(
        df, lambda field, text: f"length({text}) - {field.width}"
    )
    truncation_stats = (
        df.select(F.posexplode(excess_lengths).alias("at", "excess"))
        .where(F.col("excess") > 0)
        .groupBy((F.col("at") + 1).alias("field_position"))
        .agg(F.count("*").alias("cut_values"), F.sum("excess").alias("lost_chars"))
    )
    fields = data_dictionary(df.sparkSession, layout).join(
        truncation_stats, "field_position", "left"
    )
    return fields.select(
        "field_name", "first_position", "width", "cut_values", "lost_chars"
    ).fillna(0)


def find_slot_overflow(
    entries: DataFrame, keys: list[str], max_slots: int = SLOTS
) -> DataFrame:
    """Find the groups with more than ``max_slots`` ``(line_no, code)`` entries and summarize what is dropped.

    Large groups are never fully sorted. A top-N window finds the first dropped entry, and a code
    counts as lost if it first appears on or after that line.
    """
    cutoffs = first_n_per_group(entries, keys, ["line_no"], max_slots + 1).where(
        F.col("slot") == max_slots
    )
    cutoffs = materialize(
        cutoffs.select(
            *keys,
            F.col("line_no").alias("cut_at"),
            F.col("code").alias("first_dropped"),
        )
    )
    return (
        join_dimension(entries, cutoffs, keys, "inner", spread_by="line_no")
        .groupBy(*cutoffs.columns, "code")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
        .groupBy(*keys, "first_dropped")
        .agg(
            F.sum("lines").alias("entries"),
            F.count_if(
                F.col("code").isNotNull() & (F.col("first_line") >= F.col("cut_at"))
            ).alias("lost_codes"),
        )
        .select(
            *keys,
            "entries",
            (F.col("entries") - max_slots).alias("dropped"),
            "lost_codes",
            "first_dropped",
        )
    )


def fixed_width_truncation_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much text is truncated in each of the 154 fields of the fixed-width submission."""
    submission_rows = build_submission_rows(spark, source, AbstractOptions())
    return compute_truncation_by_field(submission_rows, SUBMISSION)


def slot_overflow_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the procedure and diagnosis lists that overflow their 25 slots.

    ``lost_codes`` counts the codes that appear only among the dropped entries. Procedure lists are
    at encounter grain, so their coverage key is an empty string.
    """
    tables = open_extracts(spark, source)
    procedures = find_slot_overflow(tables.procedure_lines, [ENCOUNTER_KEY]).withColumn(
        COVERAGE_KEY, F.lit("")
    )
    mapped = mapped_diagnoses(
        tables.claim_lines, tables.diagnosis_map
    ).withColumnRenamed("icd_code", "code")
    diagnoses = find_slot_overflow(mapped, ABSTRACT_KEY).select(
        F.lit("diagnosis").alias("kind"), "*"
    )
    return diagnoses.unionByName(procedures.withColumn("kind", F.lit("procedure")))
