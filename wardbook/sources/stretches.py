"""Split a task's CSV lines into chunks and parse each twice: starting outside quotes and starting inside them.

A chunk is a sequence of consecutive lines from one file in one Arrow batch. The two parses converge at the first
line that starts a record in both, so from that line on multiline records are assembled immediately.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LINE_FLAGS = ("opens", "closes", "is_blank", "is_anchor")
_PARSE_STATE_SCHEMA = "struct<skipped int, earlier int, extent int, ends_open boolean>"
_CHUNK_TOTALS_SCHEMA = "struct<records long, head_lines long, head_ends_open boolean, tail_lines long, ends_open boolean>"
_CHUNK_COLUMN_TYPES = {
    "stretch": "long",
    "offset": "int",
    "own_lines": "int",
    "outside": _PARSE_STATE_SCHEMA,
    "within": _PARSE_STATE_SCHEMA,
    "summary": f"struct<lines long, any_opens boolean, outside {_CHUNK_TOTALS_SCHEMA}, within {_CHUNK_TOTALS_SCHEMA}>",
}

# Pickle this module by value so the library doesn't have to be installed on Spark's Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chunk_lines(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Group lines into chunks, returning rows of ``own_lines`` lines that start ``offset`` lines into their chunk.

    ``lines_df`` has each ``line`` with its ``file``, ``piece`` and position (``place``), and the flags ``opens``
    (opens a quote if none is open), ``closes`` (closes an open quote), ``is_blank`` and ``is_anchor``.

    In the output, ``stretch`` is the chunk ID: the ``place`` of its first line. ``outside`` and ``within`` hold the
    chunk-local parse state for each initial quote state. ``skipped`` counts the lines, up to the row's first, that
    start no record. ``earlier`` counts the preceding lines of the row's record, ``extent`` is that record's line
    count, and ``ends_open`` is whether it ends inside quotes.

    The first row of a chunk carries its ``summary``, where the head is the lines that continue a previous record
    and the tail is the lines of the last record.
    """
    lines_df = lines_df.withColumn("line", F.col("line").cast("binary"))
    base_schema = lines_df.drop("place", "opens", "closes", "is_anchor").schema
    schema = StructType.fromDDL(
        ", ".join(
            [
                base_schema.toDDL(),
                *(f"`{name}` {dtype}" for name, dtype in _CHUNK_COLUMN_TYPES.items()),
            ]
        )
    )
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_boundary = np.diff(batch["place"].to_numpy()) != 1
            for name in ("file", "piece"):
                is_boundary |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                    zero_copy_only=False
                )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
            ):
                yield _build_chunk_batch(batch[start:stop], arrow_schema, max_lines)

    return lines_df.mapInArrow(split_batches, schema).withColumn(
        "line", F.col("line").cast("string")
    )


def explode_chunks(chunks_df: DataFrame) -> DataFrame:
    """Explode the output of ``chunk_lines`` back into one row per ``line``, with its ``place``."""
    # Latin-1 maps every byte to a character, so even invalid UTF-8 round-trips unchanged.
    split_sql = r"split(decode(binary(text), 'ISO-8859-1'), '\n')"
    lines = F.expr(
        f"if(own_lines = 1, array(text), transform({split_sql}, one -> string(encode(one, 'ISO-8859-1'))))"
    )
    exploded_df = chunks_df.withColumnRenamed("line", "text").select(
        "*", F.posexplode(lines).alias("at", "line")
    )
    lines_df = exploded_df.withColumn(
        "place", F.col("stretch") + F.col("offset") + F.col("at")
    )
    return lines_df.drop("text", "at", "is_blank", *_CHUNK_COLUMN_TYPES)


def _build_chunk_batch(
    lines: pa.RecordBatch, arrow_schema: pa.Schema, max_lines: int
) -> pa.RecordBatch:
    opens, closes, is_blank, is_anchor = (
        lines[name].to_numpy(zero_copy_only=False) for name in _LINE_FLAGS
    )
    line_idx = np.arange(len(lines))
    parse_states = {}
    is_continuation = {}
    summary = {"lines": len(lines), "any_opens": opens.any()}

    # Each line either resets the quote state to a fixed value, preserves it, or toggles it.
    stays_open = np.where(is_anchor, opens, ~closes)
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset_idx = np.maximum.accumulate(np.where(opens == stays_open, line_idx, -1))
    for name, starts_open in (("outside", False), ("within", True)):
        ends_open = toggle_parity ^ np.where(
            last_reset_idx < 0, starts_open, (opens ^ toggle_parity)[last_reset_idx]
        )
        is_continuation[name] = np.append(starts_open, ends_open[:-1]) & ~is_anchor
        parse_states[name], summary[name] = _compute_parse_state(
            is_continuation[name], ends_open, is_blank
        )

    converged = np.logical_or.accumulate(
        ~is_continuation["outside"] & ~is_continuation["within"]
    )
    row_starts = np.flatnonzero(
        ~(
            converged
            & is_continuation["outside"]
            & (parse_states["outside"]["extent"] <= max_lines)
        )
    )
    offsets = np.append(row_starts, len(lines)).astype(np.int32)
    derived_columns = {
        "line": pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines["line"].cast(pa.binary())), b"\n"
        ),
        "stretch": pa.repeat(lines["place"][0], len(row_starts)),
        "offset": pa.array(offsets[:-1]),
        "own_lines": pa.array(np.diff(offsets)),
        "summary": pa.array([summary], arrow_schema.field("summary").type).take(
            pa.array(row_starts, mask=row_starts > 0)
        ),
    }
    for name, state in parse_states.items():
        derived_columns[name] = pa.StructArray.from_arrays(
            [values[row_starts] for values in state.values()], list(state)
        )
    columns = [
        (
            derived_columns[name]
            if name in derived_columns
            else lines[name].take(row_starts)
        )
        for name in arrow_schema.names
    ]
    return pa.record_batch(columns, arrow_schema.names)


def _compute_parse_state(
    is_continuation: np.ndarray, ends_open: np.ndarray, is_blank: np.ndarray
) -> tuple[dict, dict]:
    """Return the per-line parse state and the chunk totals, given which lines continue a record."""
    line_idx = np.arange(len(is_continuation), dtype=np.int32)
    record_start = np.maximum.accumulate(np.where(is_continuation, 0, line_idx))
    record_end = np.minimum.accumulate(
        np.where(np.append(is_continuation[1:], False), line_idx[-1], line_idx)[::-1]
    )[::-1]
    skipped = np.cumsum(is_continuation | is_blank, dtype=np.int32)
    record_lines = record_end - record_start + 1
    totals = {
        "records": len(line_idx) - skipped[-1],
        "head_lines": record_lines[0] if is_continuation[0] else 0,
        "head_ends_open": ends_open[record_end[0]],
        "tail_lines": record_lines[-1],
        "ends_open": ends_open[-1],
    }
    return {
        "skipped": skipped,
        "earlier": line_idx - record_start,
        "extent": record_lines,
        "ends_open": ends_open[record_end],
    }, totals
