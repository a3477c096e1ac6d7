"""Schema inference: find the narrowest lossless type for each column of all-string tables.

A single pass classifies every value by kind and aggregates each column into counts per kind and a numeric range.
The inferred type is the least upper bound: integers widen to larger integers and then to decimals, and any other
mix widens to string. Numbers with a leading zero are treated as codes and remain strings.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.parsing import (
    TIMESTAMP_STRING_LENGTH,
    is_full_match,
    valid_date,
    valid_time,
)
from wardbook.operators.sizing import create_small_dataframe
from wardbook.session import run_concurrently
from wardbook.sources.extracts import Source, open_extracts, write_table
from wardbook.sources.schemas import EXTRACT_SCHEMAS
from wardbook.sources.scratch import materialize, resolve_output_folder
from wardbook.sources.times import with_text_times

VALUE_KINDS = ("missing", "integer", "decimal", "date", "time", "text")

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,18})?"
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def infer_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``inferred_type`` and value counts by kind for each string column of each table.

    Null and empty values count as missing and fit any type. A column with only missing values remains a string.
    """
    spark = next(iter(tables.values())).sparkSession
    string_columns = {
        name: [column for column, dtype in df.dtypes if dtype == "string"]
        for name, df in tables.items()
    }
    table_column_pairs = [
        (name, column) for name in tables for column in string_columns[name]
    ]
    classified_dfs = (
        _classify_values(name, df, string_columns[name])
        for name, df in tables.items()
        if string_columns[name]
    )
    classified_values = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        classified_dfs,
        create_small_dataframe(
            spark,
            table_column_pairs,
            "table_name string, column_name string, kind string, whole bigint, scale int",
        ),
    )
    count_aggs = [
        F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in VALUE_KINDS
    ]
    range_aggs = (
        F.min("whole").alias("lowest"),
        F.max("whole").alias("highest"),
        F.max("scale").alias("scale"),
    )
    profiles = classified_values.groupBy("table_name", "column_name").agg(
        *count_aggs, *range_aggs
    )
    inferred_type = _narrowest_type().alias("inferred_type")
    return profiles.select(
        "table_name",
        "column_name",
        inferred_type,
        *(f"{kind}_count" for kind in VALUE_KINDS),
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the columns with a non-string type in ``column_types``, converting their empty strings to null."""
    non_string_types = {
        column: dtype for column, dtype in column_types.items() if dtype != "string"
    }
    target_types = {
        column: "timestamp_ltz" if dtype == "timestamp" else dtype
        for column, dtype in non_string_types.items()
    }
    return df.withColumns(
        {
            column: F.nullif(column, F.lit("")).cast(dtype)
            for column, dtype in target_types.items()
        }
    )


def extract_type_inference(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Infer types for the eight extracts, write the typed tables to ``output/inferred``, and return the report."""
    extracts, output = open_extracts(spark, source), resolve_output_folder(
        spark, output
    )
    tables = {name: with_text_times(extracts.table(name)) for name in EXTRACT_SCHEMAS}
    report = materialize(infer_types(tables))
    report_rows = report.collect()

    def write_typed_table(name: str) -> None:
        column_types = {
            row.column_name: row.inferred_type
            for row in report_rows
            if row.table_name == name
        }
        write_table(
            cast_columns(tables[name], column_types),
            f"{output}/inferred/{name}.inferred.parquet",
        )

    run_concurrently(spark, write_typed_table, tables)
    return report


def _classify_values(table_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot to one row per value with its ``kind`` and, for numbers, the integer part (``whole``) and ``scale``."""
    value = F.col("value")
    length = F.octet_length("value")
    dot_position = F.instr(value, ".")
    kind = (
        F.when(value.isNull() | (value == ""), "missing")
        .when(
            is_full_match(value, _NUMBER_PATTERN),
            F.when(dot_position > 0, "decimal").otherwise("integer"),
        )
        .when((length == len("YYYY-MM-DD")) & valid_date(value).isNotNull(), "date")
        .when(
            (length == TIMESTAMP_STRING_LENGTH) & valid_time(value).isNotNull(), "time"
        )
        .otherwise("text")
    )
    is_number = F.col("kind").isin("integer", "decimal")
    return (
        df.unpivot([], columns, "column_name", "value")
        .withColumn("kind", kind)
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "kind",
            F.when(is_number, F.substring_index(value, ".", 1).cast("bigint")).alias(
                "whole"
            ),
            F.when(F.col("kind") == "decimal", length - dot_position).alias("scale"),
        )
    )


def _narrowest_type() -> Column:
    counts = {kind: F.col(f"{kind}_count") for kind in VALUE_KINDS[1:]}
    non_missing_count = reduce(Column.__add__, counts.values())
    min_value = F.col("lowest")
    max_value = F.col("highest")
    integer_candidates = (
        F.when(
            (min_value >= -(1 << bits - 1)) & (max_value <= (1 << bits - 1) - 1), dtype
        )
        for dtype, bits in _INTEGER_BITS.items()
    )
    integer_digits = F.length(
        F.greatest(F.abs(min_value), F.abs(max_value)).cast("string")
    )
    decimal_type = F.format_string(
        "decimal(%s,%s)", integer_digits + F.col("scale"), "scale"
    )
    return (
        F.when(non_missing_count == 0, "string")
        .when(counts["integer"] == non_missing_count, F.coalesce(*integer_candidates))
        .when(counts["integer"] + counts["decimal"] == non_missing_count, decimal_type)
        .when(counts["date"] == non_missing_count, "date")
        .when(counts["time"] == non_missing_count, "timestamp")
        .otherwise("string")
    )
