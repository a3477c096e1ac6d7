"""Data quality checks for the claims feed: duplicate lines, receipt lag, charge reconciliation and hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.parsing import (
    MONEY_TYPE,
    detect_date_format,
    mixed_form_date,
    total_amount,
    valid_amount,
    valid_date,
)
from wardbook.operators.sizing import get_shuffle_partitions
from wardbook.operators.windows import min_measure, total, with_group_measures
from wardbook.plans.encounters import ENCOUNTER_KEY, distinct_encounters
from wardbook.sources.extracts import Source, open_extracts, write_table
from wardbook.sources.files import check_no_input_overlap
from wardbook.sources.scratch import materialize, resolve_output_folder

CLAIM_KEYS = ("encounter_id", "patient_id", "coverage_id", "diagnosis_code")


def line_content_hash(claim_lines: DataFrame) -> Column:
    """Return a SHA-256 digest of all columns except ``line_no``, to compare lines without shuffling their text.

    Each value is length-prefixed to distinguish nulls, empty strings and values shifted between columns.
    """
    prefixed_values = (
        f"string(octet_length({name})), ':', {name}"
        for name in claim_lines.drop("line_no").columns
    )
    return F.expr(f"unhex(sha2(concat_ws('', {', '.join(prefixed_values)}), 256))")


def find_duplicate_lines(claim_lines: DataFrame) -> DataFrame:
    """Return the lines that duplicate one with a lower ``line_no``, with the retained line number and copy count."""
    lines = materialize(
        claim_lines.select(
            "line_no", "claim_id", line_content_hash(claim_lines).alias("content")
        )
    )
    line_stats = with_group_measures(
        lines,
        ["content"],
        {"kept_line_no": min_measure("line_no"), "copies": total(F.lit(1))},
    )
    return line_stats.where("line_no > kept_line_no").select(
        "line_no", "kept_line_no", "claim_id", "copies"
    )


def resent_claim_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the deduplicated claim lines to ``output/cleaned``, and return the removed duplicates."""
    lines = open_extracts(spark, source).claim_lines
    path = f"{resolve_output_folder(spark, output)}/cleaned/claim_lines.parquet"
    check_no_input_overlap(lines, path)
    duplicates = materialize(find_duplicate_lines(lines))
    write_table(lines.join(duplicates, "line_no", "left_anti"), path)
    return duplicates


def claim_receipt_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Return each claim's days from service to receipt and its received date format, based on its first line."""
    claims = (
        open_extracts(spark, source)
        .claim_lines.groupBy("claim_id")
        .agg(
            F.min_by(F.struct("service_date", "received_date"), "line_no").alias(
                "first"
            ),
            F.count("*").alias("line_count"),
        )
        .withColumns(
            {
                "service_day": valid_date("first.service_date"),
                "received_day": mixed_form_date("first.received_date"),
            }
        )
    )
    return claims.select(
        "claim_id",
        "service_day",
        "received_day",
        detect_date_format("first.received_date").alias("received_form"),
        F.datediff("received_day", "service_day").alias("lag_days"),
        "line_count",
    )


def charge_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each encounter's total cost against the sum of its deduplicated claim lines."""
    tables = open_extracts(spark, source)
    amount = valid_amount("submitted_amount").alias("amount")
    lines = tables.claim_lines.select(
        ENCOUNTER_KEY, amount, line_content_hash(tables.claim_lines)
    ).distinct()
    claim_totals = lines.groupBy(ENCOUNTER_KEY).agg(
        F.count("*").alias("lines"),
        F.count("amount").alias("amounts"),
        total_amount("amount").alias("sum"),
    )
    claimed = F.coalesce("sum", F.lit(0)).cast(MONEY_TYPE)
    difference = (claimed - F.col("cost")).cast(MONEY_TYPE)
    outcome = (
        F.when(F.col("lines").isNull(), "no_claim")
        .when(F.col("cost").isNull(), "bad_cost")
        .when(F.col("amounts") < F.col("lines"), "bad_amount")
        .when(difference == 0, "match")
        .when(difference > 0, "over")
        .otherwise("under")
    )
    encounters = distinct_encounters(tables.encounters).join(
        claim_totals, ENCOUNTER_KEY, "left"
    )
    return encounters.select(
        ENCOUNTER_KEY,
        F.col("cost").cast(MONEY_TYPE).alias("total_cost"),
        F.coalesce("lines", F.lit(0)).alias("line_count"),
        claimed.alias("claimed"),
        difference.alias("difference"),
        outcome.alias("outcome"),
    )


def approx_heavy_claim_keys(
    spark: SparkSession, source: Source, one_in: int = 100
) -> DataFrame:
    """Find heavy hitters: values of ``CLAIM_KEYS`` that appear on at least ``1 / one_in`` of all claim lines.

    The first pass builds a fixed-size frequent-items sketch per column, which has no false negatives. The
    second pass counts only those candidates, so the billions of infrequent keys are never shuffled.
    """
    lines = open_extracts(spark, source).claim_lines
    # A single task merges the per-partition sketches, so scale their number with cluster size, not data size.
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    candidates = (
        lines.coalesce(num_partitions)
        .freqItems(CLAIM_KEYS, support=0.5 / one_in)
        .first()
    )
    candidate_columns = [
        F.when(
            F.col(name).isin([value for value in values if value is not None]),
            F.col(name),
        ).alias(name)
        for name, values in zip(CLAIM_KEYS, candidates)
    ]
    counts = (
        lines.select(candidate_columns)
        .unpivot([], list(CLAIM_KEYS), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("line_estimate"))
        .withColumn(
            "total_lines",
            F.sum("line_estimate").over(Window.partitionBy("column_name")),
        )
    )
    return counts.where(
        F.col("key_value").isNotNull()
        & (F.col("line_estimate") * one_in >= F.col("total_lines"))
    )
