"""Frequent itemset mining: exact support counts for item pairs and for itemsets of any size.

Both operators deduplicate by group and item, and filter out infrequent items before collecting groups
into baskets. Basket size is thus bounded by the number of frequent items, not by the group's row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import join_dimension
from wardbook.sources.scratch import materialize

_BATCHES_PER_BLOCK = 50

# Approximate number of candidate itemsets to broadcast per pass.
MAX_CANDIDATES = 500_000


def find_frequent_pairs(
    df: DataFrame, group_col: str, item_col: str, min_groups: int
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_groups`` groups.

    ``together`` is the co-occurrence count, ``count_a`` and ``count_b`` count the groups containing
    each item, and ``groups`` is the total number of groups.

    The counts are the sparse product of the membership matrix with itself. Each task multiplies its
    own block of groups and shuffles only partial sums, so groups are never exploded into pairs. The
    largest groups, up to ``min_groups - 1``, are excluded because they would make the product dense.
    A frequent pair must also occur in another group, so their counts are added later from per-item bitmasks.
    """
    group_items = _distinct_group_items(df, group_col, item_col)
    group_sizes = materialize(group_items.groupBy("group").count())
    top_groups = [
        row.group
        for row in group_sizes.orderBy(F.desc("count"), "group").take(
            min(min_groups - 1, 63)
        )
    ]
    group_bit = F.coalesce(
        *(
            F.when(F.col("group") == group, 1 << i)
            for i, group in enumerate(top_groups)
        ),
        F.lit(0),
    )
    items = group_items.groupBy("item").agg(
        F.count("*").alias("count"), F.bit_or(group_bit).alias("mask")
    )
    items = materialize(items.where(F.col("count") >= min_groups))
    pairs = _count_co_occurrences(
        _build_baskets(group_items.where(~F.col("group").isin(top_groups)), items)
    )
    for side, other in ("ab", "ba"):
        item_stats = items.toDF(f"item_{side}", f"count_{side}", f"mask_{side}")
        pairs = join_dimension(
            pairs, item_stats, f"item_{side}", "inner", spread_by=f"item_{other}"
        )
    pairs = pairs.withColumn(
        "together", F.expr("together + bit_count(mask_a & mask_b)")
    )
    return pairs.where(F.col("together") >= min_groups).select(
        "item_a",
        "item_b",
        "together",
        "count_a",
        "count_b",
        F.lit(group_sizes.count()).alias("groups"),
    )


def find_frequent_itemsets(
    df: DataFrame,
    group_col: str,
    item_col: str,
    min_groups: int,
    min_support: Fraction,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return the itemsets of any size that meet both ``min_groups`` and ``min_support``.

    ``items`` is the sorted itemset, ``together`` is the number of groups containing it, and ``support``
    is that count as a fraction of all groups.

    Itemsets are mined level by level, as in Agrawal and Shafer, "Parallel Mining of Association Rules"
    (1996): every task counts the same candidates in its own baskets, so baskets are not reshuffled
    and common items cause no skew. Candidates come from a self-join of the previous level's frequent
    itemsets, and about ``max_candidates`` are counted per pass.
    """
    group_items = _distinct_group_items(df, group_col, item_col)
    num_groups = group_items.select("group").distinct().count()
    min_count = max(min_groups, math.ceil(min_support * num_groups))
    items = materialize(
        group_items.groupBy("item").count().where(F.col("count") >= min_count)
    )
    baskets = materialize(_build_baskets(group_items, items))
    levels = [
        items.select(F.array("item").alias("items"), F.col("count").alias("together"))
    ]
    while passes := math.ceil(
        (candidates := materialize(_generate_candidates(levels[-1]))).count()
        / max_candidates
    ):
        chunks = (
            candidates.where(F.pmod(F.xxhash64("items"), F.lit(passes)) == i)
            for i in range(passes)
        )
        counts = (
            _count_candidates(baskets, chunk.toArrow()["items"].combine_chunks())
            for chunk in chunks
        )
        levels.append(
            reduce(
                DataFrame.union,
                (materialize(c.where(F.col("together") >= min_count)) for c in counts),
            )
        )
    return reduce(DataFrame.union, levels).withColumn(
        "support", F.try_divide("together", F.lit(num_groups))
    )


def _distinct_group_items(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    return materialize(
        df.select(F.col(group_col).alias("group"), F.col(item_col).alias("item"))
        .dropna()
        .distinct()
    )


def _build_baskets(group_items: DataFrame, items: DataFrame) -> DataFrame:
    filtered = join_dimension(
        group_items, items.select("item"), "item", "left_semi", spread_by="group"
    )
    return (
        filtered.groupBy("group")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items")
    )


def _count_co_occurrences(baskets: DataFrame) -> DataFrame:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Compute one matrix row per item by counting the items that follow it in each sorted basket.
        while block := [
            batch["items"] for batch in islice(batches, _BATCHES_PER_BLOCK)
        ]:
            item_lists = pa.concat_arrays(block)
            encoded = item_lists.flatten().dictionary_encode()
            lengths = item_lists.value_lengths().to_numpy()
            item_ids = encoded.indices.to_numpy()
            basket_end = np.repeat(np.cumsum(lengths), lengths)
            positions_by_item = np.split(
                np.argsort(item_ids), np.cumsum(np.bincount(item_ids))[:-1]
            )
            for item, positions in zip(encoded.dictionary, positions_by_item):
                tail_len = basket_end[positions] - positions - 1
                tail_idx = np.arange(tail_len.sum()) + np.repeat(
                    basket_end[positions] - np.cumsum(tail_len), tail_len
                )
                paired_ids, pair_counts = np.unique(
                    item_ids[tail_idx], return_counts=True
                )
                columns = [
                    pa.repeat(item, len(paired_ids)),
                    encoded.dictionary.take(paired_ids),
                    pair_counts,
                ]
                yield pa.record_batch(columns, ["item_a", "item_b", "together"])

    counts = baskets.where(F.size("items") > 1).mapInArrow(
        count_pairs, "item_a string, item_b string, together bigint"
    )
    return counts.groupBy("item_a", "item_b").agg(F.sum("together").alias("together"))


def _generate_candidates(frequent: DataFrame) -> DataFrame:
    """Generate Apriori candidates: the itemsets of size k + 1 whose subsets of size k are all in ``frequent``."""
    prefixes = frequent.selectExpr(
        "slice(items, 1, size(items) - 1) AS stem", "element_at(items, -1) AS last"
    )
    joined = prefixes.join(prefixes.toDF("stem", "next"), "stem").where(
        F.col("last") < F.col("next")
    )
    return (
        joined.select(F.concat("stem", F.array("last", "next")).alias("items"))
        .withColumn(
            "subset",
            F.explode(F.transform("items", lambda item: F.array_remove("items", item))),
        )
        .join(frequent.select(F.col("items").alias("subset")), "subset", "left_semi")
        .groupBy("items")
        .count()
        .where(F.col("count") == F.size("items"))
        .select("items")
    )


def _count_candidates(baskets: DataFrame, candidates: pa.ListArray) -> DataFrame:
    broadcast_candidates = baskets.sparkSession.sparkContext.broadcast(candidates)

    def count_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Build a bitmap of the batch's baskets per item. An itemset's count is the popcount of their bitwise AND.
        itemsets = broadcast_candidates.value
        encoded = itemsets.flatten().dictionary_encode()
        encoded_itemsets = encoded.indices.to_numpy().reshape(max(len(itemsets), 1), -1)
        support_counts = np.zeros(len(itemsets), np.int64)
        for batch in batches:
            item_ids = (
                pc.index_in(batch["items"].flatten(), encoded.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            row_ids = np.repeat(np.arange(len(batch)), batch["items"].value_lengths())[
                item_ids >= 0
            ]
            bitmaps = np.zeros(
                (len(encoded.dictionary), len(batch) // 64 + 1), np.uint64
            )
            np.bitwise_or.at(
                bitmaps,
                (item_ids[item_ids >= 0], row_ids // 64),
                1 << (row_ids % 64).astype(np.uint64),
            )
            for start in range(0, len(itemsets), 256):
                intersections = np.bitwise_and.reduce(
                    bitmaps[encoded_itemsets[start : start + 256]], axis=1
                )
                support_counts[start : start + 256] += np.bitwise_count(
                    intersections
                ).sum(axis=1, dtype=np.int64)
        yield pa.record_batch({"items": itemsets, "together": support_counts}).filter(
            support_counts > 0
        )

    counts = baskets.mapInArrow(count_support, "items array<string>, together bigint")
    return counts.groupBy("items").agg(F.sum("together").alias("together"))
