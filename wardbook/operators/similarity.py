"""Exact set-similarity join by prefix and positional filtering.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.windows import total, with_group_measures
from wardbook.sources.scratch import materialize

SETS_PER_SLICE = 1_000


def jaccard_similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    sets_per_slice: int = SETS_PER_SLICE,
) -> DataFrame:
    """Return the distinct ``(left_set, right_set)`` pairs with a Jaccard ``similarity`` of at least ``threshold``.

    Each side has one column of sorted arrays of distinct tokens. Sets are deduplicated before they
    are compared. Two sets that meet the threshold must share a token in their prefixes (their
    rarest tokens), so only prefix tokens are used as join keys. Tokens that are still skewed are
    salted into slices on both sides, and each pair of slices becomes a separate join key.
    """
    sides = [
        side.toDF("set").withColumn("is_left", F.lit(i == 0))
        for i, side in enumerate((left, right))
    ]
    tokens = (
        sides[0].unionByName(sides[1]).distinct().withColumn("member", F.explode("set"))
    )
    tokens_with_counts = with_group_measures(
        tokens, ["member"], {"uses": total(F.lit(1))}
    )
    prefixes = materialize(
        tokens_with_counts.groupBy("is_left", "set")
        .agg(
            F.sort_array(F.collect_list(F.struct("uses", "member")))["member"].alias(
                "rarest_first"
            )
        )
        .select("is_left", "set", F.posexplode("rarest_first").alias("rarer", "member"))
        .withColumn("rest", F.size("set") - F.col("rarer"))
        .where(
            F.col("rest") * threshold.denominator >= F.size("set") * threshold.numerator
        )
    )
    filters = {"left": F.col("is_left"), "right": ~F.col("is_left")}
    prefixes = with_group_measures(
        prefixes,
        ["member"],
        {side: total(f.cast("int")) for side, f in filters.items()},
    )

    def salt_side(side: str, other: str) -> DataFrame:
        num_slices = {name: F.ceil(F.col(name) / sets_per_slice) for name in filters}
        return prefixes.where(filters[side] & (F.col(other) > 0)).select(
            "member",
            F.col("set").alias(f"{side}_set"),
            F.col("rest").alias(f"{side}_rest"),
            F.pmod(F.xxhash64("set"), F.greatest(num_slices[side], F.lit(1))).alias(
                f"{side}_slice"
            ),
            F.explode(F.sequence(F.lit(0), num_slices[other] - 1)).alias(
                f"{other}_slice"
            ),
        )

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * (threshold.denominator + threshold.numerator)
            >= size_sum * threshold.numerator
        )

    # Positional filter: the overlap is bounded by the shorter suffix starting at the first shared token.
    size_sum = F.size("left_set") + F.size("right_set")
    overlap = F.size(F.array_intersect("left_set", "right_set"))
    candidates = salt_side("left", "right").join(
        salt_side("right", "left"), ["member", "left_slice", "right_slice"]
    )
    matches = candidates.where(
        meets_threshold(F.least("left_rest", "right_rest")) & meets_threshold(overlap)
    )
    return matches.select(
        "left_set", "right_set", (overlap / (size_sum - overlap)).alias("similarity")
    ).distinct()
