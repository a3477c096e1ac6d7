"""Skew-aware joins that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.sizing import (
    HotKeys,
    find_hot_keys,
    is_small,
    materialize_if_large,
)

_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")

BLOOM_FILTER_WORDS = 1 << 21


class KeyBloomFilter:
    """A Bloom filter over column ``key`` of ``keys_df``. Calling it drops most unmatched rows without a shuffle.

    Each key sets three bits in one of ``size`` 64-bit words, which bounds the broadcast size. The false positive
    rate is about 1% for up to five keys per word (ten million keys by default) and increases beyond that.
    """

    def __init__(self, keys_df: DataFrame, key: str, size: int = BLOOM_FILTER_WORDS):
        bits = (
            F.expr(f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {shift}) & 63))")
            for shift in (40, 46, 52)
        )
        self._word = F.pmod(F.xxhash64(key), F.lit(size))
        self._bits = reduce(Column.bitwiseOR, bits)
        words = keys_df.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bits).alias("_bits")
        )
        self._words = F.broadcast(materialize_if_large(words))

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._is_set(), "left_semi")

    def dropped(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows that the filter rejects. None of their keys is in ``keys_df``."""
        return rows.join(self._words, self._is_set(), "left_anti")

    def _is_set(self) -> Column:
        unset_bits = self._bits.bitwiseAND(F.bitwise_not(self._words["_bits"]))
        return (self._words["_word"] == self._word) & (unset_bits == 0)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has at most one row per ``key``.

    The dimension is broadcast if it is known to be small. Otherwise, fact rows with a hot key are
    salted by the column ``spread_by``, which should have high cardinality within each key, and the
    matching dimension row is replicated once per salt bucket.

    Hot keys are detected in ``key_source`` if given. Pass the stored table that the facts come from:
    scanning one of its columns is cheaper than computing the facts.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(
            f"unsupported join type {how!r}; expected one of {', '.join(_JOIN_TYPES)}"
        )
    join_keys = [key] if isinstance(key, str) else list(key)
    if is_small(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how)
    hot_keys = find_hot_keys(facts if key_source is None else key_source, join_keys)
    if hot_keys is None:
        return facts.join(dimension, join_keys, how)
    return salted_join(facts, dimension, join_keys, how, spread_by, hot_keys).drop(
        "_salt"
    )


def join_one_to_many(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    *,
    spread_by: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``parents``, unique on a non-null ``key``, to ``children``, which may be heavily skewed.

    Adaptive query execution can't split the right side of a left join, so the children of hot parents
    are salted by their non-null column ``spread_by``. ``key_source``, if given, must have exactly the
    same keys as ``children``.
    """
    key_source = children if key_source is None else key_source
    hot_keys = find_hot_keys(key_source, [key])
    if hot_keys is None:
        return parents.join(children, key, "left")
    # Unmatched replicas of a hot parent are just empty salt buckets. Keep one only if the parent has no children.
    hot_parents = (
        key_source.where(hot_keys.test())
        .select(key, F.lit(True).alias("_has_children"))
        .distinct()
    )
    flagged_parents = parents.join(F.broadcast(hot_parents), key, "left")
    joined = salted_join(children, flagged_parents, [key], "right", spread_by, hot_keys)
    is_childless = F.col("_has_children").isNull() & (F.col("_salt") == 0)
    columns = [*parents.columns, *children.drop(key).columns]
    return joined.where(F.col(spread_by).isNotNull() | is_childless).select(columns)


def latest_per_key(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. ``order_col`` must be unique within a key.

    Rows are partially aggregated before the shuffle. Each column is aggregated separately, so unused ones are pruned.
    """
    return rows.groupBy(*keys).agg(
        *(
            F.max_by(col, order_col).alias(col)
            for col in rows.columns
            if col not in keys
        )
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    spread_by: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join on ``join_keys`` and ``_salt``, salting hot keys in ``skewed_df`` and replicating them in ``lookup_df``."""
    num_buckets = hot_keys.slices()
    salted = skewed_df.withColumn("_salt", F.pmod(F.hash(spread_by), num_buckets))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how)
