"""Shared helpers for the text operators: normalising text and adding result columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.joins import KeyBloomFilter

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Lets operators that materialize every step delete shuffle files without waiting for the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``directory``."""
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_derived_columns(
    docs: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``derive_columns`` builds from it."""
    temp_col = get_unused_column_name(docs, "result")
    return (
        docs.withColumn(temp_col, value)
        .withColumns(dict(derive_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def row_key() -> list[Column]:
    """Return the composite key of ``doc_id`` and ``text_hash``, which distinguishes texts that share an ID."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``findings`` (at most one per ``row_key``) and add the columns that ``derive_columns`` builds from them.

    ``derive_columns`` receives each row's finding as a struct, or null if there is no match. The join key
    includes the ID, so duplicate texts don't cause skew, and the shuffle hash join avoids sorting the texts.
    The ``text`` column is only shuffled if it is used downstream.
    """
    return _join_findings(docs, findings.hint("shuffle_hash"), derive_columns, how)


def with_sparse_findings(
    docs: DataFrame,
    findings: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Like ``with_findings`` with a left or left anti join, for materialized findings that match few rows.

    A size-bounded Bloom filter selects the candidate rows; all others bypass the shuffle. The findings grow
    with the corpus, so they are never broadcast and use a sort-merge join, which can spill to disk.
    """
    bloom_filter = KeyBloomFilter(findings, "doc_id")
    unmatched = bloom_filter.dropped(docs).withColumns(
        dict(derive_columns(F.lit(None).cast(findings.schema)))
    )
    return unmatched.union(
        _join_findings(bloom_filter(docs), findings.hint("merge"), derive_columns, how)
    )


def _join_findings(
    docs: DataFrame,
    findings: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    how: str,
) -> DataFrame:
    finding_col = get_unused_column_name(docs, "finding")
    hash_col = get_unused_column_name(docs, "text_hash")
    finding = F.col(finding_col)
    finding_structs = findings.select(F.struct("*").alias(finding_col))
    join_condition = F.col("doc_id").eqNullSafe(finding["doc_id"]) & (
        F.col(hash_col) == finding["text_hash"]
    )
    joined = docs.withColumn(hash_col, F.xxhash64("text")).join(
        finding_structs, join_condition, how
    )
    return joined.withColumns(dict(derive_columns(finding))).drop(finding_col, hash_col)
