"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import drop_positions
from wardbook.llm.corpus import (
    WHITE_SPACE,
    ascii_lower,
    row_key,
    text_or_empty,
    with_sparse_findings,
)
from wardbook.llm.line_index import HASH_COLUMNS, LineIndex
from wardbook.sources.scratch import materialize, new_scratch_path


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    batches: int = 4,
    index: LineIndex | None = None,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least ``min_length``
    code points that occurs in at least ``min_documents`` documents is kept only in the one with the
    largest id: documents are indexed in ``batches`` by descending id, and the first batch containing
    a line owns it. To process a later delivery incrementally, pass the ``index`` used for the earlier
    ones; their documents then count too, and existing owners are preserved. Deliveries are identified
    by a content fingerprint, so reruns are idempotent, even after an interruption.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id count as
    one document but are all returned; a null id ranks lowest. Texts are processed in full. Existing
    columns with an output name are overwritten, and an empty corpus returns no rows.
    """
    index = index or LineIndex(docs.sparkSession, new_scratch_path(docs.sparkSession))
    lines = materialize(_hash_lines(docs, min_length))
    fingerprint, boundaries = _compute_fingerprint_and_boundaries(lines, batches)
    for batch_number, batch_filter in enumerate(
        _build_descending_batch_filters(index.pinned(fingerprint, boundaries))
    ):
        n_indexed_batches = index.add(
            lines.where(batch_filter), label=f"{fingerprint}n{batch_number}"
        )

    # Both join sides are materialised, which lets adaptive execution split the skewed partition of a very common line.
    repeated_lines = materialize(
        index.entries(n_indexed_batches)
        .where(F.col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    lines_to_drop = (
        lines.join(repeated_lines, HASH_COLUMNS)
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
    )
    return with_sparse_findings(
        docs,
        materialize(lines_to_drop),
        lambda findings: _build_line_removal_columns(findings["positions"]),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of each eligible line. 64-bit hashes would collide in a large corpus."""
    return (
        docs.select(*row_key(), "text")
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .where(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .withColumns(
            {
                name: F.xxhash64(F.lit(seed), "line")
                for seed, name in enumerate(HASH_COLUMNS)
            }
        )
        .drop("line")
    )


def _compute_fingerprint_and_boundaries(
    lines: DataFrame, batches: int
) -> tuple[str, list[int]]:
    """Return an order-independent fingerprint of the lines, and the ids that split them into roughly equal batches."""
    checksum = F.sum(F.xxhash64(*lines.columns).cast("decimal(38)"))
    quantiles = F.percentile_approx(
        F.col("doc_id").cast("long"), [i / batches for i in range(batches)], 100
    )
    *content_stats, boundaries = lines.agg(F.count("*"), checksum, quantiles).first()
    return (
        hashlib.sha256(repr(content_stats).encode()).hexdigest()[:24],
        (boundaries or [])[1:],
    )


def _build_descending_batch_filters(boundaries: Sequence[int]) -> list[Column]:
    doc_id = F.col("doc_id")
    conditions = []
    below_upper_bound = F.lit(True)
    for boundary in sorted(set(boundaries), reverse=True):
        conditions.append(below_upper_bound & (doc_id >= boundary))
        below_upper_bound = doc_id < boundary
    return [*conditions, below_upper_bound | doc_id.isNull()]


def _build_line_removal_columns(positions: Column) -> dict[str, Column]:
    lines = F.split(text_or_empty(), "\n")
    cleaned_text = F.array_join(drop_positions(lines, positions), "\n")
    return {
        "text": F.when(positions.isNull(), F.col("text")).otherwise(cleaned_text),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
    }
