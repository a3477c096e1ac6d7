"""Helpers for reading incoming files as streams and starting the queries that write the results."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wardbook.plans.options import require_one_of
from wardbook.session import default_settings
from wardbook.sources import files
from wardbook.sources.delimited import read_csv
from wardbook.sources.schemas import EXTRACT_SCHEMAS
from wardbook.sources.stored_table import StoredTable

_MAX_BUFFERED_ROWS_PER_TASK = 20_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)

# State grows with the number of keys, so store it on disk. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Tracking the state row count costs an extra lookup per changed key. A register's table already provides that count.
UPSERT_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream extract ``table`` from the Parquet files that arrive in ``folder`` or its subfolders."""
    require_one_of(table, EXTRACT_SCHEMAS, "extract")
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(EXTRACT_SCHEMAS[table])
        .parquet(folder)
    )


def start_landing(
    spark: SparkSession,
    folder: str,
    table: str,
    landing: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Convert the CSV files for ``table`` that arrive in ``folder`` to Parquet files in ``landing``.

    Spark's streaming CSV source would read each file in a single task and alter quoted line breaks in CRLF files.
    Instead, each batch of new files is parsed by ``read_csv`` and committed to ``landing`` atomically, exactly once.
    """
    require_one_of(table, EXTRACT_SCHEMAS, "extract")

    def write_batch(new_files_df: DataFrame, batch_id: int) -> None:
        staging_path = f"{landing}/_drafts/{batch_id}"
        target_path = f"{landing}/rows/{batch_id}"
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
            for (path,) in new_files_df.collect()
        ]
        if paths and not files.exists(spark, target_path):
            read_csv(spark, paths, EXTRACT_SCHEMAS[table]).write.parquet(
                staging_path, mode="overwrite"
            )
            files.commit_path(spark, staging_path, target_path)

    files.make_folder(spark, f"{landing}/rows")
    files_df = (
        _build_stream_reader(spark, files_per_batch)
        .schema(_BINARY_FILE_SCHEMA)
        .format("binaryFile")
        .load(folder)
    )
    return start(files_df.select("path"), write_batch, landing, interval)


def read_landed(
    spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows that ``start_landing`` writes to ``landing``."""
    return read_feed(spark, f"{landing}/rows", table, files_per_batch)


def combine_within_partitions(
    stream: DataFrame, combine: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Pre-aggregate each partition with ``combine``, which must accept its own output as part of its input.

    Deduplication and custom stateful operators shuffle every row by key, and Spark allows no aggregation
    before them. This map-side combine replaces a partial aggregation, so a hot key doesn't overload one task.
    """

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer = (
                combine(pa.Table.from_batches([*buffer, batch]))
                .cast(batch.schema)
                .to_batches()
            )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_ROWS_PER_TASK:
                yield from buffer
                buffer = []
        yield from buffer

    return stream.mapInArrow(reduce_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, however late its duplicates arrive. Only the keys are stored in state."""

    def drop_duplicates(rows: pa.Table) -> pa.Table:
        indexed_keys = pa.table({"key": rows[key], "place": np.arange(len(rows))})
        return rows.take(
            indexed_keys.group_by("key", use_threads=False).aggregate(
                [("place", "min")]
            )["place_min"]
        )

    return combine_within_partitions(stream, drop_duplicates).dropDuplicates([key])


def start(
    stream: DataFrame,
    store: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows, with its batch ID, to ``store``.

    With a trigger ``interval`` such as ``5 minutes`` the query keeps running; without one it stops after
    processing all available files. The checkpoint location is ``folder/_checkpoint``.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(store).trigger(**trigger)
    )
    # A query copies the session's settings at startup, so they can be restored right afterwards.
    with default_settings(stream.sparkSession, STATE_SETTINGS):
        return writer.option("checkpointLocation", f"{folder}/_checkpoint").start()


def start_upserts(
    changes_df: DataFrame, table: StoredTable, interval: str | None
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation into ``table`` whenever they change."""
    with default_settings(changes_df.sparkSession, UPSERT_SETTINGS):
        return start(
            changes_df,
            lambda batch, batch_id: table.upsert(batch, version=batch_id),
            table.path,
            interval,
        )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a micro-batch so it can be reused without rerunning its stateful operators."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    rate_limit_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    return spark.readStream.options(recursiveFileLookup=True, **rate_limit_options)
