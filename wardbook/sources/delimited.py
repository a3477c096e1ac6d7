"""Read and write UTF-8 CSV with headers. Quotes are doubled, whitespace is preserved and an empty field is null."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.sources import files
from wardbook.sources.records import (
    file_path,
    find_records,
    is_single_record,
    read_lines,
)
from wardbook.sources.schemas import to_string_schema

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_DIALECT, "header": "true", "emptyValue": ""}

# Fail the job on a mismatched header or a record with the wrong field count. Column pruning is disabled
# because Spark only applies both checks in full when it parses every column.
READ_OPTIONS = {
    **_DIALECT,
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "columnPruning": "false",
}

# Parse outcomes: as many fields as the header, fewer fields, more fields, or an unclosed quote.
WHOLE = "whole"
PADDED = "padded"
LONG = "long"
CUT = "cut"

# Header validation follows the session's case sensitivity. Use one file per task, since a task with
# several files would stop after the first.
_HEADER_CHECK_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.files.maxPartitionBytes": "1",
}


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV columns as strings, then cast them to the types in ``schema``.

    ``path`` is a file, a folder (read recursively), a glob pattern, or a list of those. Every file's header is
    validated eagerly. Lines may end with LF or CRLF, quoted line breaks are preserved, and large files are split
    across tasks. An initial scan finds the files with multiline records. Only those are materialized as lines;
    all others are parsed directly from the source.
    """
    _check_headers(spark, [path] if isinstance(path, str) else path, schema)
    lines = read_lines(spark, path)
    raw_df = spark.read.options(**READ_OPTIONS, recursiveFileLookup=True).csv(
        path, schema=to_string_schema(schema)
    )
    # The collected paths are bounded by Spark's own file listing. Filtering on them prunes whole files from both scans.
    if multiline_files := [
        file
        for (file,) in lines.where(~is_single_record(F.col("line")))
        .select("file")
        .distinct()
        .collect()
    ]:
        records = (
            find_records(lines.where(F.col("file").isin(multiline_files)))
            .rows()
            .where(F.col("record_no") > 0)
        )
        multiline_df = with_parse_outcomes(records, F.lit(len(schema))).select(
            parse_fields(record_text_or_fail(WHOLE), schema.names)
        )
        raw_df = multiline_df.union(
            raw_df.where(~F.col("_metadata.file_path").isin(multiline_files))
        )
    return cast_to_schema(raw_df, schema)


def with_parse_outcomes(records: DataFrame, width: Column) -> DataFrame:
    """Add each record's parse ``outcome``, given a header with ``width`` fields."""
    comparison = F.sign(F.col("fields") - width).cast("int")
    width_outcome = F.lit([PADDED, WHOLE, LONG])[comparison + 1]
    return records.withColumn(
        "outcome", F.when(F.col("is_cut"), CUT).otherwise(width_outcome)
    )


def record_text_or_fail(*allowed_outcomes: str) -> Column:
    """Return a record's text, or fail the job if its outcome isn't in ``allowed_outcomes``.

    The error message gives the file and line number but exposes no field values.
    """
    reason = (
        F.when(F.col("outcome") == PADDED, "fewer fields than its header")
        .when(F.col("outcome") == LONG, "more fields than its header")
        .otherwise("a quote that is never closed")
    )
    error_message = F.format_string(
        "the record at line %s of %s has %s", "first_line", file_path(), reason
    )
    return F.when(F.col("outcome").isin(*allowed_outcomes), F.col("text")).otherwise(
        F.raise_error(error_message)
    )


def parse_fields(text: Column, column_names: Sequence[str]) -> Column:
    """Parse a record's leading fields into the string columns ``column_names``. Missing fields are null."""
    # A generator parses each record once; a filter on a plain struct field would duplicate the from_csv call.
    return F.inline(
        F.array(
            F.from_csv(
                text, ", ".join(f"`{name}` string" for name in column_names), _DIALECT
            )
        )
    )


def cast_to_schema(text: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns of an all-string DataFrame to the types in ``schema``."""
    return text.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files, each with a header, overwriting the job's previous output."""
    df.write.options(**WRITE_OPTIONS).csv(
        files.claim_output(df.sparkSession, path), mode="overwrite"
    )


def write_csv_by_year(
    df: DataFrame, year: Column, years: Iterable[int], path: str
) -> None:
    """Write CSV partitioned into ``year=YYYY`` folders in a single pass over the rows.

    Any year in ``years`` that has no rows gets a header-only file.
    """
    spark = df.sparkSession
    writer = (
        df.withColumn("year", year)
        .write.partitionBy("year")
        .option("partitionOverwriteMode", "static")
    )
    writer.options(**WRITE_OPTIONS).csv(
        files.claim_output(spark, path), mode="overwrite"
    )
    for partition in sorted(
        {f"year={number}" for number in years} - set(files.list_children(spark, path))
    ):
        df.limit(0).write.options(**WRITE_OPTIONS).csv(f"{path}/{partition}")


def _check_headers(spark: SparkSession, paths: list[str], schema: StructType) -> None:
    """Validate each file's header by reading up to its first record, in a cloned session to isolate the settings."""
    strict_session = spark._jsparkSession.cloneSession()
    for key, value in _HEADER_CHECK_SETTINGS.items():
        strict_session.conf().set(key, value)
    reader = strict_session.read().schema(to_string_schema(schema).toDDL())
    reader = reader.options(
        {**READ_OPTIONS, "multiLine": "true", "recursiveFileLookup": "true"}
    )
    records = reader.csv(spark._jvm.PythonUtils.toSeq(paths))
    records.limit(1).write().format("noop").mode("append").save()
