"""Ingest the raw extracts into typed Parquet tables, which are much faster for downstream jobs to read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.parsing import TIMESTAMP_STRING_LENGTH
from wardbook.session import run_concurrently
from wardbook.sources.delimited import write_csv
from wardbook.sources.extracts import TYPED_SUFFIX, Source, open_extracts, write_table
from wardbook.sources.files import check_no_input_overlap
from wardbook.sources.schemas import EXTRACT_SCHEMAS
from wardbook.sources.scratch import resolve_output_folder
from wardbook.sources.times import (
    time_columns,
    unreadable_column,
    with_text_times,
    with_typed_times,
)


def ingest_extracts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the eight extracts to ``output/tables`` with parsed timestamps and return a load report.

    No rows are dropped: an invalid timestamp becomes null, and the raw row is also written to
    ``output/quarantine`` as CSV for correction and resubmission. Each extract is parsed only once,
    because both the quarantined rows and the report are derived from the stored table.
    """
    extracts = open_extracts(spark, source)
    output_folder = resolve_output_folder(spark, output)

    def ingest_table(table_name: str) -> DataFrame:
        extract = extracts.table(table_name)
        path = f"{output_folder}/tables/{table_name}{TYPED_SUFFIX}"
        check_no_input_overlap(extract, path)
        stored_df = write_table(with_typed_times(with_text_times(extract)), path)
        if timestamp_columns := time_columns(stored_df.schema):
            quarantine_predicate = " OR ".join(
                f"{unreadable_column(column)} != ''" for column in timestamp_columns
            )
            write_csv(
                with_text_times(stored_df.where(quarantine_predicate)),
                f"{output_folder}/quarantine/{table_name}.csv",
            )
        return build_load_report(table_name, stored_df)

    return reduce(
        DataFrame.union, run_concurrently(spark, ingest_table, EXTRACT_SCHEMAS)
    )


def build_load_report(table_name: str, stored_df: DataFrame) -> DataFrame:
    """Return row, empty value, character and invalid timestamp counts for each string column of the raw extract."""
    timestamp_columns = time_columns(stored_df.schema)

    def build_metrics_sql(column: str) -> str:
        text_column, parsed_count = (
            (unreadable_column(column), f"count({column})")
            if column in timestamp_columns
            else (column, "0")
        )
        non_empty_count = f"count_if({text_column} != '')"
        char_count = f"coalesce(sum(length({text_column})), 0) + {parsed_count} * {TIMESTAMP_STRING_LENGTH}"
        invalid_count = non_empty_count if column in timestamp_columns else "0L"
        return f"'{table_name}', '{column}', count(*), count(*) - {parsed_count} - {non_empty_count}, {char_count}, {invalid_count}"

    row_exprs = [
        build_metrics_sql(column)
        for column in EXTRACT_SCHEMAS[table_name].names
        if column != "line_no"
    ]
    output_columns = (
        "table_name, column_name, row_count, null_count, char_count, invalid_count"
    )
    return stored_df.selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({output_columns})"
    )
