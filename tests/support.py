"""Helpers for building small test tables and comparing job output with reference SQL."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook.operators.sizing import HOT_ROWS_SETTING
from wardbook.sources.records import read_lines
from wardbook.sources.schemas import SCHEMAS
from wardbook.sources.scratch import checkpoint

# Force small tables to use the plans intended for very large ones: disable automatic broadcast joins
# and partition coalescing, and lower the hot-key threshold to 12 rows. The time zone and ANSI mode
# are set to non-default values, which must not affect any result.
AT_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_ROWS_SETTING: "12",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_lines_with_split_size(
    split_size: int, spark: SparkSession, path: str
) -> DataFrame:
    """Run ``read_lines`` with one task per ``split_size`` bytes, without applying that size to later stages."""
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(split_size),
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        return checkpoint(read_lines(spark, path))


def stop_on_purpose(*_: object, **__: object) -> None:
    """Simulate a job failure when patched in for one of its steps."""
    raise RuntimeError("stopped on purpose")


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted values are null.

    Rows without a ``line_no`` are numbered in input order.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        numbered_rows = [
            {"line_no": line_no, **row}
            for line_no, row in enumerate(rows.get(name, ()), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(numbered_rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_csv_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows of an input table to a single CSV file with a header, using Python's ``csv`` module."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(
            file, SCHEMAS[table].names, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(
            {"line_no": line_no, **row} for line_no, row in enumerate(rows, start=1)
        )


def read_csv_folder(folder: Path | str) -> tuple[list[str], list[list[str]]]:
    """Return the shared header and the records of all CSV files in ``folder``, in filename order."""
    headers, records = set(), []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *file_records = csv.reader(file)
        headers.add(tuple(header))
        records += file_records
    (header,) = headers
    return list(header), records


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(query: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``folder`` with DuckDB and return the (column name, Spark type) pairs and rows."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for table_path in filter(Path.is_file, Path(folder).glob("*.parquet")):
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = conn.sql(query)
        spark_types = [
            _SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps converted to naive UTC."""
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"\n{got}\nis not\n{wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``query``."""
    expected_dtypes, expected_rows = run_sql(query, folder)
    assert df.dtypes == expected_dtypes, f"\n{df.dtypes}\nis not\n{expected_dtypes}"
    assert_same_rows(collect_sorted_rows(df), expected_rows)


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, value) for value in floats_last]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
