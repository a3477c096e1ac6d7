"""Helpers for converting and accessing time columns in raw and typed tables.

A raw table stores times as strings. A typed table stores timestamps, plus a companion column with the
original string for invalid values, so the conversion is lossless and every job gives the same result on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from wardbook.functions.parsing import format_utc_timestamp, valid_time


def time_columns(schema: StructType) -> list[str]:
    """Return the names of the time columns, identified by their ``_time`` suffix."""
    return [name for name in schema.names if name.endswith("_time")]


def unreadable_column(name: str) -> str:
    """Return the name of the typed table's column that stores unparseable values of time column ``name``."""
    return f"{name}_unreadable"


def typed_schema(schema: StructType) -> StructType:
    """Return the schema that ``with_typed_times`` produces for a raw table."""
    time_cols = time_columns(schema)
    fields = [
        StructField(field.name, TimestampType()) if field.name in time_cols else field
        for field in schema
    ]
    return StructType(
        fields
        + [StructField(unreadable_column(name), StringType()) for name in time_cols]
    )


def with_typed_times(raw_df: DataFrame) -> DataFrame:
    """Convert a raw table to a typed table."""
    time_cols = time_columns(raw_df.schema)
    unparseable_cols = {
        unreadable_column(name): F.when(valid_time(name).isNull(), F.col(name))
        for name in time_cols
    }
    return raw_df.withColumns(unparseable_cols).withColumns(
        {name: valid_time(name) for name in time_cols}
    )


def with_text_times(df: DataFrame) -> DataFrame:
    """Convert a typed table back to a raw table. A raw table is left unchanged."""
    time_cols = time_columns(df.schema)
    string_cols = {name: time_as_text(df, name) for name in time_cols}
    return df.withColumns(string_cols).drop(*map(unreadable_column, time_cols))


def is_typed(df: DataFrame, name: str) -> bool:
    """Return whether time column ``name`` already has timestamp type."""
    return isinstance(df.schema[name].dataType, TimestampType)


def time_as_timestamp(df: DataFrame, name: str) -> Column:
    """Return time column ``name`` as a timestamp, with null for invalid values."""
    return F.col(name) if is_typed(df, name) else valid_time(name)


def time_as_text(df: DataFrame, name: str) -> Column:
    """Return time column ``name`` as the original string from the extract."""
    if not is_typed(df, name):
        return F.col(name)
    fallback_cols = (
        [unreadable_column(name)] if unreadable_column(name) in df.columns else []
    )
    return F.coalesce(format_utc_timestamp(name), *fallback_cols)


def time_in_years(df: DataFrame, name: str, first_year: int, last_year: int) -> Column:
    """Build a predicate that time column ``name`` is valid and within UTC years ``first_year`` through ``last_year``.

    The bounds are compared directly with the stored column, so Parquet predicate pushdown can skip other years.
    """
    bounds = [
        F.lit(f"{first_year:04d}-01-01T00:00:00Z"),
        F.lit(f"{last_year:04d}-12-31T23:59:59Z"),
    ]
    if is_typed(df, name):
        bounds = [valid_time(bound) for bound in bounds]
    return F.col(name).between(*bounds) & time_as_timestamp(df, name).isNotNull()
