"""Diagnosis map maintenance: unmapped codes, mapping suggestions and change impact analysis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.joins import join_dimension
from wardbook.operators.numbering import with_running_totals
from wardbook.operators.similarity import jaccard_similarity_join
from wardbook.operators.slots import first_n_per_group
from wardbook.plans.diagnoses import (
    ABSTRACT_KEY,
    billed_lines,
    current_diagnosis_map,
    clean_diagnosis_map,
)
from wardbook.plans.encounters import distinct_encounters
from wardbook.sources.extracts import Source, open_extracts
from wardbook.sources.scratch import materialize, materialize_with_metrics

CODE_COLUMN = "diagnosis_code"


def unmapped_diagnosis_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the codes missing from the map, ranked by the number of claim lines and encounters that use them.

    ``cumulative_share`` is the fraction of unmapped uses resolved by mapping this code and all higher-ranked ones.
    """
    tables = open_extracts(spark, source)
    claims = tables.claim_lines.select(
        CODE_COLUMN, "diagnosis_description", F.lit(True).alias("is_claim")
    )
    reasons = distinct_encounters(tables.encounters).select(
        "reason_code", "reason_description", F.lit(False)
    )
    description_counts = (
        claims.union(reasons)
        .where(F.col(CODE_COLUMN).isNotNull())
        .groupBy(CODE_COLUMN, "diagnosis_description")
        .agg(F.count("*").alias("count"), F.count_if("is_claim").alias("claims"))
    )
    codes = description_counts.groupBy(CODE_COLUMN).agg(
        F.sum("count").alias("uses"),
        F.sum("claims").alias("claim_uses"),
        _most_frequent_description(),
    )
    unmapped = codes.join(
        current_diagnosis_map(tables.diagnosis_map), CODE_COLUMN, "left_anti"
    )
    unmapped, totals = materialize_with_metrics(unmapped, uses=F.sum("uses"))
    ranked = with_running_totals(
        unmapped,
        [F.desc("uses"), CODE_COLUMN],
        {"priority": F.lit(1), "so_far": F.col("uses")},
    )
    return ranked.select(
        F.col(CODE_COLUMN).alias("code"),
        "claim_uses",
        (F.col("uses") - F.col("claim_uses")).alias("reason_uses"),
        "description",
        "priority",
        (F.col("so_far") / totals["uses"]).alias("cumulative_share"),
    )


def code_map_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the principal diagnoses that differ between the map's original and latest entries.

    A diagnosis is ``gained``, ``lost``, ``recoded`` on the same claim line, or ``moved`` to another line.
    """
    tables = open_extracts(spark, source)
    versions = (
        clean_diagnosis_map(tables.diagnosis_map)
        .groupBy(CODE_COLUMN)
        .agg(
            F.min_by("icd_code", "line_no").alias("old"),
            F.max_by("icd_code", "line_no").alias("new"),
        )
    )
    lines = join_dimension(
        billed_lines(tables.claim_lines),
        versions,
        CODE_COLUMN,
        "inner",
        spread_by="line_no",
    )

    def build_principal_aggs(version: str) -> list[Column]:
        mapped_line = F.when(F.col(version).isNotNull(), F.col("line_no"))
        return [
            F.min_by(version, mapped_line).alias(f"{version}_code"),
            F.min(mapped_line).alias(f"{version}_line"),
        ]

    old_code = F.col("old_code")
    new_code = F.col("new_code")
    change_kind = (
        F.when(old_code.isNull(), "gained")
        .when(new_code.isNull(), "lost")
        .when(F.col("old_line") == F.col("new_line"), "recoded")
        .otherwise("moved")
    )
    principals = lines.groupBy(*ABSTRACT_KEY).agg(
        *build_principal_aggs("old"), *build_principal_aggs("new")
    )
    return principals.where(~old_code.eqNullSafe(new_code)).select(
        *ABSTRACT_KEY, old_code, new_code, change_kind.alias("change_kind")
    )


def diagnosis_map_suggestions(
    spark: SparkSession,
    source: Source,
    min_similarity: Fraction = Fraction(2, 5),
    suggestions: int = 3,
) -> DataFrame:
    """Suggest the most similar mapped codes for each unmapped code, comparing their most frequent descriptions.

    ``similarity`` is the Jaccard similarity (intersection over union) of the two descriptions' word sets.
    """
    tables = open_extracts(spark, source)
    description_counts = (
        tables.claim_lines.groupBy(CODE_COLUMN, "diagnosis_description")
        .count()
        .dropna()
    )
    words = F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{N}]+"), 0)
    descriptions = description_counts.groupBy(CODE_COLUMN).agg(
        _most_frequent_description()
    )
    descriptions = descriptions.select(
        CODE_COLUMN, F.sort_array(F.array_distinct(words)).alias("words")
    )
    codes = materialize(
        descriptions.join(
            current_diagnosis_map(tables.diagnosis_map), CODE_COLUMN, "left"
        )
    )

    unmapped = codes.where(F.col("icd_code").isNull()).selectExpr(
        f"{CODE_COLUMN} AS code", "words AS left_set"
    )
    # Codes with the same word set always tie, so only the first `suggestions` of them can appear in the result.
    mapped = first_n_per_group(
        codes.where(F.col("icd_code").isNotNull()),
        ["words"],
        [CODE_COLUMN],
        suggestions,
    )
    mapped = mapped.selectExpr(
        f"{CODE_COLUMN} AS similar_code", "icd_code", "words AS right_set"
    )
    similar_pairs = jaccard_similarity_join(
        unmapped.select("left_set"), mapped.select("right_set"), min_similarity
    )
    order_by = [F.desc("similarity"), "similar_code"]
    top_matches = first_n_per_group(
        similar_pairs.join(mapped, "right_set"), ["left_set"], order_by, suggestions
    )
    rank = (F.col("slot") + 1).alias("place")
    return unmapped.join(top_matches, "left_set").select(
        "code", rank, "similar_code", "icd_code", "similarity"
    )


def _most_frequent_description() -> Column:
    """Return an aggregate that picks the description with the highest ``count``, breaking ties lexicographically."""
    description = F.col("diagnosis_description")
    return F.min_by(
        description,
        F.when(description.isNotNull(), F.struct(-F.col("count"), description)),
    ).alias("description")
