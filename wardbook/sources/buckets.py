"""Bucketed Parquet tables, which Spark can join and aggregate on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog. These tables are external and registered only
temporarily, so the data needs no metastore and persists across sessions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardbook.sources import files


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write ``df`` to a new folder, bucketed and sorted by ``key``, with one file per bucket."""
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(df.sparkSession, path)
        )


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by ``write_buckets``. ``key`` and ``num_buckets`` must match those used to write it."""
    with _temporary_table_name(spark) as table_name:
        storage_clause = f"USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) {storage_clause} LOCATION {{at}}",
            at=files.qualify_path(spark, path),
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"wardbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
