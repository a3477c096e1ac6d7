"""Shard a corpus along a Hilbert curve over metadata columns, so a filter on any of them skips most files.

The grid and shard boundaries are computed from narrow aggregates. The texts are shuffled once, into
size-bounded ranges of the curve, so a shard of any size is written by as many tasks as it needs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence, Set
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardbook.llm.arrays import bind
from wardbook.llm.corpus import (
    text_or_empty,
    get_unused_column_name,
    with_derived_columns,
)
from wardbook.llm.hilbert import hilbert_index
from wardbook.operators.numbering import with_running_totals
from wardbook.operators.sizing import get_shuffle_partitions
from wardbook.operators.windows import total, with_running_measures
from wardbook.session import run_concurrently
from wardbook.sources.scratch import materialize, materialize_with_metrics

ROW_OVERHEAD_BYTES = 16
MAX_BROADCAST_FILES = 1_000_000

# Bounds on the bytes written per task. Within them, the task count equals the session's shuffle partition count.
MIN_RANGE_BYTES = 4 << 20
MAX_RANGE_BYTES = 128 << 20

_CURVE_ORDER = ["curve_index", "doc_id"]


def row_size() -> Column:
    """Return a document's size: the UTF-8 bytes of its text plus ``ROW_OVERHEAD_BYTES`` for its id and length."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def with_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    law: str = "rows",
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index`` and a zero-based ``shard`` by range partitioning on curve index and document id.

    Each of the ``dimensions`` is quantised into ``2 ** bits`` equal-frequency bins. ``law`` selects the balancing
    metric: with ``rows``, shard row counts differ by at most one; with ``bytes``, each shard is within one
    document of an equal share. A heavily skewed value simply spans several shards.

    Nulls sort first, a null text is sized as an empty one, and long texts are never split. Duplicate rows are
    counted individually and split across shards where balancing requires it. Shards may be empty, and an empty
    corpus returns no rows. Existing columns with the same name as an output column are overwritten.
    """
    return _order_by_curve(docs, dimensions, bits, {law}).with_parts(
        shard=(law, shards)
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    shards: int,
    law: str = "rows",
    bits: int = 6,
) -> DataFrame:
    """Write the result of ``with_shards`` as Parquet to a new ``folder``, and return its manifest.

    The manifest records each file's ``shard``, ``first_slot`` and ``n_rows``, its min/max statistics per
    dimension (the ``lowest`` and ``highest`` structs), and its range on the curve (``begins`` and ``ends``).
    """
    spark = docs.sparkSession
    partitioner = _order_by_curve(docs, dimensions, bits, {law, "bytes"})
    task_col = get_unused_column_name(docs, "task")
    min_tasks, max_tasks = (
        math.ceil(partitioner.totals["bytes"] / size)
        for size in (MAX_RANGE_BYTES, MIN_RANGE_BYTES)
    )
    n_tasks = max(min_tasks, min(max_tasks, get_shuffle_partitions(spark)))
    sharded = (
        partitioner.with_parts(shard=(law, shards), **{task_col: ("bytes", n_tasks)})
        .repartitionById(n_tasks, task_col)
        .drop(task_col)
    )
    sharded.limit(0).write.parquet(f"{folder}/schema")
    sharded.sortWithinPartitions("shard", *_CURVE_ORDER).write.partitionBy(
        "shard"
    ).parquet(f"{folder}/data")

    written = spark.read.schema(sharded.schema).parquet(f"{folder}/data")
    sort_key = F.struct(*_CURVE_ORDER)
    file_stats = written.groupBy(
        "shard", written.metadataColumn("_metadata")["file_name"].alias("file")
    ).agg(
        F.count("*").alias("n_rows"),
        F.struct(*(F.min(name).alias(name) for name in dimensions)).alias("lowest"),
        F.struct(*(F.max(name).alias(name) for name in dimensions)).alias("highest"),
        F.min(sort_key).alias("begins"),
        F.max(sort_key).alias("ends"),
    )
    running_total = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("begins", "ends", "file")
    )
    file_stats.withColumn("first_slot", running_total - F.col("n_rows")).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_shards(
    spark: SparkSession, folder: str, within: Mapping[str, tuple] | None = None
) -> DataFrame:
    """Read the stored rows and add ``slot``, each row's contiguous zero-based position in its shard.

    ``within`` maps dimensions to inclusive bounds. Files that don't overlap those bounds are skipped.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    conditions = [F.lit(True)]
    for name, (low, high) in (within or {}).items():
        manifest = manifest.where(
            (F.col("highest")[name] >= low) & (F.col("lowest")[name] <= high)
        )
        conditions.append(F.col(name).between(low, high))
    paths = [f"{folder}/data"]
    if within:
        paths = [
            f"{folder}/data/shard={shard}/{file}"
            for shard, file in manifest.select("shard", "file").collect()
        ]
    reader = spark.read.schema(spark.read.parquet(f"{folder}/schema").schema).option(
        "basePath", f"{folder}/data"
    )
    df = reader.parquet(*paths).where(reduce(Column.__and__, conditions))

    source_col = get_unused_column_name(df, "source_file")
    entry_col = get_unused_column_name(df, "manifest_entry")
    file_offsets = manifest.select(
        F.struct("shard", "file", "first_slot").alias(entry_col)
    )
    join_condition = (F.col("shard") == F.col(entry_col)["shard"]) & (
        F.col(source_col)["file_name"] == F.col(entry_col)["file"]
    )
    return (
        df.withColumn(source_col, df.metadataColumn("_metadata"))
        .join(
            (
                F.broadcast(file_offsets)
                if manifest.count() <= MAX_BROADCAST_FILES
                else file_offsets
            ),
            join_condition,
        )
        .withColumn(
            "slot", F.col(entry_col)["first_slot"] + F.col(source_col)["row_index"]
        )
        .drop(source_col, entry_col)
    )


def _order_by_curve(
    docs: DataFrame, dimensions: Sequence[str], bits: int, metrics: Set[str]
) -> _RangePartitioner:
    if not metrics <= {"rows", "bytes"}:
        raise ValueError("unknown law; expected rows or bytes")
    if not dimensions:
        raise ValueError("name at least one dimension")
    # Materialize driver-local data; otherwise Spark would parse the list of range boundaries again for every row.
    docs = docs if docs.inputFiles() else materialize(docs)
    bin_cols = run_concurrently(
        docs.sparkSession,
        lambda name: _RangePartitioner(docs, [name]).part("rows", 2**bits),
        dimensions,
    )
    indexed = with_derived_columns(
        docs,
        F.array(*bin_cols),
        lambda coords: {
            "curve_index": hilbert_index(
                [coords[axis] for axis in range(len(bin_cols))], bits
            )
        },
    )
    return _RangePartitioner(indexed, _CURVE_ORDER, weigh_bytes="bytes" in metrics)


class _RangePartitioner:
    """Range partitioner on ``order``, balanced by ``rows`` or ``bytes``. Only boundary keys are collected."""

    def __init__(
        self, rows: DataFrame, order: Sequence[str], weigh_bytes: bool = False
    ):
        self._rows = rows
        self._weights = {"rows": F.lit(1)} | (
            {"bytes": row_size()} if weigh_bytes else {}
        )
        self._key = F.struct(
            *(F.col(name).alias(f"by{i}") for i, name in enumerate(order))
        )
        weight_sums = (
            F.sum(weight).alias(metric) for metric, weight in self._weights.items()
        )
        key_weights = rows.groupBy(self._key.alias("key")).agg(*weight_sums)
        keys, totals = materialize_with_metrics(
            key_weights, **{metric: F.sum(metric) for metric in self._weights}
        )
        self.totals = {metric: amount or 1 for metric, amount in totals.items()}
        cumulative = with_running_totals(
            keys, ["key"], {f"{metric}_so_far": F.col(metric) for metric in totals}
        )
        self._keys = cumulative.withColumns(
            {
                f"{metric}_before": F.col(f"{metric}_so_far") - F.col(metric)
                for metric in totals
            }
        )

    def part(self, law: str, parts: int) -> Column:
        """Return the id of the partition in which a row's key starts, so equal keys share a partition."""
        if parts < 1:
            raise ValueError(f"rows can't be cut into {parts} parts")
        partition_id = self._part_at(f"{law}_before", law, parts).alias("part")
        lower_bounds = self._keys.groupBy(partition_id).agg(F.min("key").alias("key"))
        bounds_json = lower_bounds.agg(
            F.to_json(F.sort_array(F.collect_list(F.struct("*"))))
        ).first()[0]
        bounds = F.from_json(F.lit(bounds_json), ArrayType(lower_bounds.schema))

        def binary_search(key: Column) -> Column:
            steps = F.lit([2**power for power in reversed(range(parts.bit_length()))])
            return F.aggregate(
                steps,
                F.lit(0),
                lambda i, step: F.when(
                    F.get(bounds, i + step)["key"] <= key, i + step
                ).otherwise(i),
            )

        return F.get(bounds, bind(self._key, binary_search))["part"]

    def with_parts(self, **specs: tuple[str, int]) -> DataFrame:
        """Add one column per (metric, partition count) spec, holding the partition in which each row starts.

        Per-row running totals are computed only for duplicate keys that span a partition boundary.
        """
        spans_boundary = (
            self._part_at(f"{metric}_before", metric, n_parts)
            != self._part_at(f"{metric}_so_far - 1", metric, n_parts)
            for metric, n_parts in specs.values()
        )
        split_keys = self._keys.where(
            (F.col("rows") > 1) & reduce(Column.__or__, spans_boundary)
        ).drop(*self._weights)
        partition_cols = {name: self.part(*spec) for name, spec in specs.items()}
        if split_keys.count() == 0:
            return self._rows.withColumns(partition_cols)
        helper_cols = (
            value.alias(name)
            for name, value in {"key": self._key, **self._weights}.items()
        )
        # Safe to broadcast: there are fewer split keys than partitions.
        df = self._rows.withColumns(partition_cols).select(
            F.struct("*").alias("row"), *helper_cols
        )
        split_keys = F.broadcast(split_keys)
        preceding_totals = {
            f"{metric}_earlier": total(metric) for metric in self._weights
        }
        duplicates = with_running_measures(
            df.join(split_keys, "key"),
            ["rows_before"],
            [*self._weights],
            preceding_totals,
        )
        row = F.col("row")
        for name, (metric, n_parts) in specs.items():
            row = row.withField(
                name,
                self._part_at(
                    f"{metric}_before + coalesce({metric}_earlier, 0)", metric, n_parts
                ),
            )
        return (
            df.join(split_keys, "key", "left_anti")
            .select("row")
            .union(duplicates.select(row))
            .select("row.*")
        )

    def _part_at(self, offset: str, law: str, parts: int) -> Column:
        return F.expr(
            f"int(CAST({offset} AS decimal(20)) * {parts} div {self.totals[law]})"
        )
