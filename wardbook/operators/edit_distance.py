"""An exact edit-distance join that uses deletion neighbourhoods as blocking keys.

Two strings within k edits of each other become equal after deleting at most k characters from each, and the
same holds for their prefixes of any fixed length. Both sides are joined on these variants, and distances are computed
only for the candidate pairs. See Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries" (2007).
"""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import join_dimension
from wardbook.operators.sizing import get_shuffle_partitions
from wardbook.sources.scratch import materialize

# Blocking uses the longest prefix that yields at most this many variants. Distances still use the full strings.
MAX_VARIANTS = 2_048


def edit_distance_join(
    left_df: DataFrame,
    right_df: DataFrame,
    max_edits: int,
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Return distinct ``(left_text, right_text)`` pairs whose Levenshtein ``distance``, in code points, is at most ``max_edits``.

    Each input must have a single string column. Nulls never match, and inputs are deduplicated before the join.
    """
    if max_edits < 0:
        raise ValueError("the number of edits can't be negative")
    valid_lengths = (
        n
        for n in range(max_variants)
        if sum(comb(n, k) for k in range(max_edits + 1)) <= max_variants
    )
    prefix_length = max(valid_lengths, default=0)
    texts_by_side = {
        "left": _assign_text_ids(left_df, "left"),
        "right": _assign_text_ids(right_df, "right"),
    }
    left_variants, right_variants = (
        _hash_deletion_variants(df, side, max_edits, prefix_length)
        for side, df in texts_by_side.items()
    )
    candidates_df = left_variants.join(right_variants, "variant").where(
        F.abs(F.col("left_length") - F.col("right_length")) <= max_edits
    )
    candidates_df = materialize(candidates_df.select("left_id", "right_id").distinct())
    joined_df = join_dimension(
        candidates_df, texts_by_side["left"], "left_id", spread_by="right_id"
    )
    joined_df = join_dimension(
        joined_df,
        texts_by_side["right"],
        "right_id",
        spread_by="left_id",
        key_source=candidates_df,
    )
    distances_df = joined_df.select(
        "left_text",
        "right_text",
        F.levenshtein("left_text", "right_text").alias("distance"),
    )
    return distances_df.where(F.col("distance") <= max_edits)


def _assign_text_ids(df: DataFrame, side: str) -> DataFrame:
    distinct_df = df.toDF(f"{side}_text").dropna().distinct()
    return materialize(
        distinct_df.withColumn(f"{side}_id", F.monotonically_increasing_id())
    )


def _hash_deletion_variants(
    df: DataFrame, side: str, max_edits: int, prefix_length: int
) -> DataFrame:
    """Hash every variant produced by deleting up to ``max_edits`` characters from each string's prefix."""
    text = F.col(f"{side}_text")
    variants_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), f"{side}_id"
    ).select(
        f"{side}_id",
        F.length(text).alias(f"{side}_length"),
        F.left(text, F.lit(prefix_length)).alias("variant"),
        F.lit(1).alias("place"),
    )
    # Delete left to right so each set of positions is generated once. Deleting past the last character is a no-op.
    for _ in range(max_edits):
        variants_df = variants_df.withColumn(
            "place", F.explode(F.sequence("place", F.length("variant") + 1))
        )
        variants_df = variants_df.withColumn(
            "variant", F.overlay("variant", F.lit(""), "place", 1)
        )
    return (
        variants_df.withColumn("variant", F.xxhash64("variant"))
        .drop("place")
        .distinct()
    )
