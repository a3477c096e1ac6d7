"""Size estimation and hot key detection, used by operators to choose an execution strategy.

These affect only how work is distributed across tasks, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbook.sources.scratch import materialize

HOT_ROWS_SETTING = "spark.wardbook.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000

# Only the most frequent keys are split. Any other key has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 5_000
_SAMPLED_ROWS_PER_HOT_KEY = 50

# Slices (salt buckets) are hash-partitioned, so each task needs several to balance the load.
_SLICES_PER_TASK = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame) -> bool:
    """Whether everything that ``frame`` reads fits ``spark.sql.autoBroadcastJoinThreshold``.

    This bounds a frame that doesn't multiply its input rows. Unlike Spark's own estimate, it stays
    meaningful after a join of small tables. Inputs of unknown size are never small.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return (
        input_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if is_small(df) else materialize(df)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, identified by hash. Applies to any DataFrame with the key columns.

    ``shares`` maps each hash to the key's row count as a multiple of the target row count per task.
    """

    digest: str
    shares: Mapping[int, float]
    tasks: int

    def test(self) -> Column:
        """Return a predicate that is true for rows with a hot key. Never null."""
        return self._among(self.shares)

    def slices(self) -> Column:
        """Return the number of salt buckets for a row's key: 1 if it isn't hot, otherwise increasing with skew."""
        # Round up to powers of four to limit the number of distinct bucket counts and keep the expression small.
        tiers = defaultdict(list)
        for key_hash, skew_ratio in self.shares.items():
            tiers[
                min(
                    _SLICES_PER_TASK * self.tasks,
                    4 ** math.ceil(math.log(2 * skew_ratio, 4)),
                )
            ].append(key_hash)
        return F.coalesce(
            *(
                F.when(self._among(key_hashes), count)
                for count, key_hashes in tiers.items()
            ),
            F.lit(1),
        )

    def ranges(self) -> int:
        """Return the number of range partitions, one per task, for the rows of all hot keys combined."""
        return min(self.tasks, math.ceil(2 * sum(self.shares.values())))

    def _among(self, key_hashes: Iterable[int]) -> Column:
        return F.expr(
            f"{self.digest} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """The keys with about ``spark.wardbook.hotKeyRows`` rows or more; None if there are none.

    They are judged by a sample of the key columns. Null is a key like any other.
    """
    if df.isStreaming or is_small(df):
        return None
    row_threshold = int(
        df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    sample_threshold = min(row_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    top_keys = (
        df.select(*keys)
        .sample(fraction=sample_threshold / row_threshold, seed=0)
        .groupBy(F.expr(hash_expr))
        .count()
        .where(F.col("count") >= sample_threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    skew_ratios = {key_hash: count / sample_threshold for key_hash, count in top_keys}
    return (
        HotKeys(hash_expr, skew_ratios, get_shuffle_partitions(df.sparkSession))
        if skew_ratios
        else None
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few local rows, such as model coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
