"""Load the extracts and lookup tables that every job reads, from a folder or from DataFrames."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardbook.sources import files
from wardbook.sources.buckets import read_buckets
from wardbook.sources.delimited import read_csv
from wardbook.sources.editions import get_latest_edition
from wardbook.sources.schemas import ENCOUNTER_TABLES, OPTIONAL_LOOKUP_SCHEMAS, SCHEMAS
from wardbook.sources.times import typed_schema

TYPED_SUFFIX = ".typed.parquet"
_SUFFIXES = (TYPED_SUFFIX, ".parquet", ".csv", "")

# Folder names of the encounter store and of its bucketed and unbucketed parts.
BY_ENCOUNTER = "by_encounter"
BUCKETS = "buckets"
APART = "apart"


class Extracts:
    """Exposes the tables in ``SCHEMAS`` as attributes, loading each lazily on first access.

    When backed by an encounter store, ``parts`` holds the bucketed and unbucketed data as separate sources.
    """

    def __init__(
        self,
        loader: Callable[[str], DataFrame],
        parts: Mapping[str, Extracts] | None = None,
    ):
        self.table = cache(loader)
        self.parts = parts or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(
                f"unknown table {name!r}; expected one of {', '.join(SCHEMAS)}"
            )
        return self.table(name)

    def optional(self, name: str) -> DataFrame | None:
        """Return the table ``name``, or None if it is missing from the source."""
        try:
            return self.table(name)
        except (FileNotFoundError, KeyError):
            return None

    def replacing(self, **tables: DataFrame) -> Extracts:
        """Return a copy of this source with the given tables overridden."""
        non_encounter_tables = {
            name: df for name, df in tables.items() if name not in ENCOUNTER_TABLES
        }
        preserve_parts = self.parts and all(
            tables[name] is self.table(name)
            for name in tables.keys() - non_encounter_tables
        )
        parts = {
            label: part.replacing(**non_encounter_tables)
            for label, part in self.parts.items()
            if preserve_parts
        }
        return Extracts(
            lambda name: tables[name] if name in tables else self.table(name), parts
        )


Source = str | os.PathLike | Mapping[str, DataFrame] | Extracts


def open_extracts(spark: SparkSession, source: Source) -> Extracts:
    """Open a job's ``source``: a folder of tables, or a mapping of table names to DataFrames."""
    if isinstance(source, Extracts):
        return source
    if isinstance(source, Mapping):
        return Extracts(source.__getitem__)
    return open_folders(spark, [os.fspath(source)])


def open_folders(spark: SparkSession, folders: Sequence[str]) -> Extracts:
    """Open tables that are spread over several folders, such as successive export runs.

    In each folder, a table resolves to the first that exists of ``NAME.typed.parquet`` (written by the ingest job),
    ``NAME.parquet``, ``NAME.csv`` and a CSV folder ``NAME``. Its rows are unioned across all folders that
    contain it. A folder may be a glob pattern, such as ``runs/2023-*``. If a folder has an encounter store,
    the encounter tables are read only from that store.
    """
    resolved_folders = [
        folder for pattern in folders for folder in files.glob_paths(spark, pattern)
    ]

    def load_table(name: str) -> DataFrame:
        paths = [
            path
            for folder in resolved_folders
            if (path := _find_table_path(spark, folder, name))
        ]
        if not paths:
            raise FileNotFoundError(f"no table {name!r} in {', '.join(folders)}")
        return reduce(
            DataFrame.unionByName, (_read(spark, path, name) for path in paths)
        )

    stores = [
        path
        for folder in resolved_folders
        if files.exists(spark, path := f"{folder}/{BY_ENCOUNTER}")
    ]
    if len(stores) > 1:
        raise ValueError(
            f"only one store by encounter can be read, not {' and '.join(stores)}"
        )
    return (
        with_encounter_store(spark, Extracts(load_table), stores[0])
        if stores
        else Extracts(load_table)
    )


def with_encounter_store(
    spark: SparkSession, base_tables: Extracts, path: str
) -> Extracts:
    """Return a source that reads encounter tables from the store at ``path`` and all others from ``base_tables``."""
    folder, manifest = get_latest_edition(spark, path)

    def build_extracts(
        reader: Callable[[str, StructType], DataFrame],
        parts: Mapping[str, Extracts] | None = None,
    ) -> Extracts:
        def load_table(name: str) -> DataFrame:
            return (
                reader(name, typed_schema(SCHEMAS[name]))
                if name in ENCOUNTER_TABLES
                else base_tables.table(name)
            )

        return Extracts(load_table, parts)

    def build_parquet_reader(*parts: str) -> Callable[[str, StructType], DataFrame]:
        return lambda name, schema: spark.read.schema(schema).parquet(
            *(f"{folder}/{part}/{name}" for part in parts)
        )

    def read_bucketed_table(name: str, schema: StructType) -> DataFrame:
        return read_buckets(
            spark,
            f"{folder}/{BUCKETS}/{name}",
            schema,
            "encounter_id",
            manifest[BUCKETS],
        )

    return build_extracts(
        build_parquet_reader(BUCKETS, APART),
        {
            BUCKETS: build_extracts(read_bucketed_table),
            APART: build_extracts(build_parquet_reader(APART)),
        },
    )


def get_extract_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, or zstd if unset. Extracts are mostly hex ids, which Snappy can't compress."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def write_table(
    df: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write a Parquet table, overwriting the job's previous output, and read it back."""
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(
        files.claim_output(df.sparkSession, path),
        mode="overwrite",
        compression=compression,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _find_table_path(spark: SparkSession, folder: str, name: str) -> str | None:
    candidates = (f"{folder.rstrip('/')}/{name}{suffix}" for suffix in _SUFFIXES)
    return next((path for path in candidates if files.exists(spark, path)), None)


def _read(spark: SparkSession, path: str, name: str) -> DataFrame:
    schema = (SCHEMAS | OPTIONAL_LOOKUP_SCHEMAS)[name]
    if path.endswith(".parquet"):
        stored_schema = typed_schema(schema) if path.endswith(TYPED_SUFFIX) else schema
        return (
            spark.read.schema(stored_schema)
            .parquet(path)
            .selectExpr(*stored_schema.names)
        )
    return read_csv(spark, path, schema)
