"""Parallel record boundary detection for multiline CSV files, whose quoted values contain line breaks.

Files are split at line boundaries, so a task doesn't know whether its first line is inside quotes. Each task
divides its split (the ``piece`` column) into chunks of a few thousand lines (the ``stretch`` column) and
summarizes every chunk for both initial quote states. A running parity over the summaries resolves the actual
state and numbers the records. The result is joined back to the lines, with a broadcast if it is small enough.
Only records that a task couldn't assemble locally are then grouped: those at chunk boundaries, and those
that depend on the initial quote state.

Lines end with LF or CRLF. A quote opens a value only at the start of a field, so a stray one, as in
``5" pipe``, is literal text. Blank lines between records are ignored.

A record truncated inside quotes absorbs the lines after it. Recovery ends it before the next anchor: a line
that clearly starts a new record. Anchors are part of the same summaries, so they are also found in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.operators.sizing import materialize_if_large
from wardbook.operators.windows import (
    Measure,
    max_measure,
    min_measure,
    total,
    with_running_measures,
)
from wardbook.sources.scratch import materialize, materialize_with_metrics
from wardbook.sources.stretches import chunk_lines, explode_chunks

# A quote left open for more lines is treated as corruption, so the rest of the file doesn't end up in one task.
MAX_RECORD_LINES = 100_000

# Each chunk's metadata is about 100 bytes. This caps the broadcast size while covering five billion lines.
MAX_BROADCAST_STRETCHES = 500_000

# Number of lines to scan for a header. If the header doesn't end within them, all lines are scanned.
_HEADER_SCAN_LINES = 100

_OPEN_QUOTED_VALUE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_WITHIN_QUOTES_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_VALUE_PATTERN}"[^,]*+|[^",][^,]*+|),)*+{_OPEN_QUOTED_VALUE_PATTERN}\z'
_QUOTED_VALUE_PATTERN = r'"(?<![^,]")(?:[^"]++|"")*+"'
_STRICT_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_VALUE_PATTERN}"|[^",]*+)'
_WELL_FORMED_RECORD_PATTERN = (
    rf"\A(?:{_STRICT_FIELD_PATTERN},)*+{_STRICT_FIELD_PATTERN}\r?\z"
)
_MID_FIELD_CLOSING_QUOTE_PATTERN = r'\A(?:[^"]++|"")*+"(?!,|\r?\z)'
_BLANK_CHARS = "".join(map(chr, range(ord(" ") + 1)))

_RECORD_KEYS = ["file", "record_no", "line_no"]


@dataclass(frozen=True)
class CsvRecords:
    """CSV records, represented as materialized ``lines`` and per-chunk position metadata (``stretches``).

    ``header_reach`` is the start offset of the last split that may contain part of a header. Multiline
    records can occur only if ``any_joined`` is true.
    """

    lines: DataFrame
    stretches: DataFrame
    max_lines: int
    stretch_count: int
    header_reach: int | None
    any_joined: bool | None

    def rows(self) -> DataFrame:
        """Return each record's ``file``, ``record_no``, ``line_no``, ``first_line`` and ``text``.

        ``record_no`` is the record's index in its file, with the header at 0, and ``first_line`` is the 1-based
        line where it starts. ``line_no`` numbers all non-header records from 1, across files in name order.
        ``text`` excludes the line terminator, and ``fields`` is its ``field_count``.

        ``is_open`` flags a record with an unclosed quote. ``is_cut`` flags one that is open or exceeds
        ``max_lines`` lines; it is returned as one row per ``part`` of up to that many lines. Otherwise ``part`` is 0.
        """
        return self._rows_of(self.lines)

    def headers(self) -> DataFrame:
        """Return the header record of each file, reading only the leading splits."""
        leading_df = self._rows_of(
            self.lines.where(F.col("piece") <= (self.header_reach or 0))
        )
        return leading_df.where((F.col("record_no") == 0) & (F.col("part") == 0))

    def counts(self) -> DataFrame:
        """Return per-file counts of ``records`` (including the header), ``lines`` and trailing ``open_lines``."""
        return self.stretches.groupBy("file").agg(
            F.sum("records").alias("records"),
            F.sum("lines").alias("lines"),
            F.max_by("open_lines", "lines_before").alias("open_lines"),
        )

    def recovered(self, widths_df: DataFrame) -> CsvRecords:
        """Recompute record boundaries, ending any record with an unclosed quote before the next anchor.

        ``widths_df`` maps each ``file`` to its header's field count, ``width``. An anchor is a line that is a
        well-formed record of that width, or that can't continue a quoted value because text follows its first
        unescaped quote. A valid value that contains a complete record on its own line is therefore treated as
        truncated. The source files are not reread.
        """
        return (
            _build_anchored_records(
                explode_chunks(self.lines), widths_df, self.max_lines
            )
            if self.any_joined
            else self
        )

    def _rows_of(self, lines_df: DataFrame) -> DataFrame:
        chunks_df = self.stretches.drop("file", "piece")
        chunks_df = (
            F.broadcast(chunks_df)
            if self.stretch_count <= MAX_BROADCAST_STRETCHES
            else chunks_df
        )
        joined_df = lines_df.join(chunks_df, "stretch").withColumn(
            "reading", F.expr("if(is_within, within, outside)")
        )
        records_started = "(offset + 1 - reading.skipped)"
        start = "(offset - reading.earlier)"
        open_at_chunk_end = f"reading.ends_open AND {start} + reading.extent = lines"
        indexed_df = joined_df.selectExpr(
            *"file line fields own_lines is_blank".split(),
            f"records_before + {records_started} - 1 AS record_no",
            f"line_no_before + {records_started} AS line_no",
            "lines_before + offset + 1 AS first_line",
            f"if(is_within AND {start} = 0, lines_before_head, lines_before + {start}) AS lines_before_record",
            f"if({open_at_chunk_end}, tail_last_line, lines_before + {start} + reading.extent) AS last_line",
            f"if({open_at_chunk_end}, tail_is_open, reading.ends_open) AS is_open",
        )
        line_count = F.col("last_line") - F.col("lines_before_record")
        indexed_df = indexed_df.withColumn(
            "is_cut", F.col("is_open") | (line_count > self.max_lines)
        )
        records_df = indexed_df.where(
            (line_count == F.col("own_lines")) & ~F.col("is_blank")
        ).selectExpr(
            *_RECORD_KEYS,
            "0L AS part",
            "is_open",
            "is_cut",
            "first_line",
            "line AS text",
            "fields",
        )
        if self.any_joined:
            part = F.expr(
                f"(first_line - 1 - lines_before_record) div {self.max_lines}"
            )
            text = F.array_join(
                F.sort_array(F.collect_list(F.struct("first_line", "line")))["line"],
                "\n",
            )
            parts = indexed_df.where(line_count > F.col("own_lines")).groupBy(
                *_RECORD_KEYS, part, "is_open", "is_cut"
            )
            assembled_df = parts.agg(F.min("first_line"), text.alias("text"))
            records_df = records_df.union(
                assembled_df.withColumn("fields", field_count(F.col("text")))
            )
        ends_with_cr = F.col("text").endswith("\r") & ~F.col("is_cut")
        stripped_text = F.when(
            ends_with_cr, F.expr("left(text, length(text) - 1)")
        ).otherwise(F.col("text"))
        return records_df.withColumn("text", stripped_text)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a file, folder or glob as ``file``, ``piece`` (split start offset) and ``line``, preserving any CR."""
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS piece",
        "value AS line",
    )


def find_records(lines_df: DataFrame, max_lines: int = MAX_RECORD_LINES) -> CsvRecords:
    """Find record boundaries in lines with the ``read_lines`` schema. Each split must be read in order by one task.

    The lines are read once and materialized, so the result stays valid if the files are appended to later.
    """
    indexed_df = lines_df.withColumn("place", F.monotonically_increasing_id())
    return _build_records(
        _with_line_flags(indexed_df, is_anchor=F.lit(False)), max_lines
    )


def find_first_records(
    lines_df: DataFrame, max_lines: int = MAX_RECORD_LINES
) -> CsvRecords:
    """Run ``find_records`` on only enough lines to get the ``headers`` of all files."""
    indexed_df = lines_df.where(F.col("piece") == 0).withColumn(
        "place", F.monotonically_increasing_id()
    )
    numbered_df = indexed_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("file").orderBy("place"))
    )
    leading_records = find_records(
        numbered_df.where(F.col("place") <= _HEADER_SCAN_LINES).drop("place"), max_lines
    )
    incomplete_headers_df = leading_records.counts().where(
        "records = int(open_lines > 0)"
    )
    return (
        leading_records
        if incomplete_headers_df.isEmpty()
        else find_records(lines_df, max_lines)
    )


def recover_records(
    lines_df: DataFrame, widths_df: DataFrame, max_lines: int = MAX_RECORD_LINES
) -> CsvRecords:
    """Compute ``find_records(lines_df).recovered(widths_df)``, materializing the lines once instead of twice."""
    return _build_anchored_records(
        lines_df.withColumn("place", F.monotonically_increasing_id()),
        widths_df,
        max_lines,
    )


def is_single_record(line: Column) -> Column:
    """Return whether a line has no unclosed quote and no carriage return before its end."""
    return ~_ends_within_quotes(line) & ~(line.contains("\r") & line.rlike(r"\r(?!\z)"))


def field_count(text: Column) -> Column:
    """Return the number of fields in a record."""
    unquoted_text = F.when(
        text.contains('"'), F.regexp_replace(text, _QUOTED_VALUE_PATTERN, "")
    ).otherwise(text)
    return (
        F.octet_length(unquoted_text)
        - F.octet_length(F.replace(unquoted_text, F.lit(",")))
        + 1
    )


def file_path() -> Column:
    """Return the URL-decoded path of a record's ``file``."""
    return F.coalesce(
        F.try_url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), "file"
    )


def _build_records(flagged_df: DataFrame, max_lines: int) -> CsvRecords:
    chunked_df = chunk_lines(flagged_df.drop("fields"), max_lines).withColumn(
        "fields", field_count(F.col("line"))
    )
    lines_df = materialize(chunked_df, compression="zstd")
    summaries_df = lines_df.where(F.col("offset") == 0).select(
        "file", "piece", "stretch", "summary.*"
    )
    chunks_df, metrics = materialize_with_metrics(
        _resolve_chunk_boundaries(materialize_if_large(summaries_df)),
        stretch_count=F.count("*"),
        header_reach=F.expr(
            "max(piece) FILTER (WHERE records_before <= int(is_within))"
        ),
        any_joined=F.bool_or("any_opens"),
    )
    return CsvRecords(lines_df, chunks_df, max_lines, **metrics)


def _build_anchored_records(
    indexed_df: DataFrame, widths_df: DataFrame, max_lines: int
) -> CsvRecords:
    # The widths table has no more rows than Spark's own file listing. A broadcast join preserves line order.
    lines_df = indexed_df.join(F.broadcast(widths_df), "file", "left")
    return _build_records(
        _with_line_flags(lines_df, _is_anchor(F.col("line"), F.col("width"))).drop(
            "width"
        ),
        max_lines,
    )


def _ends_within_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_WITHIN_QUOTES_PATTERN)


def _is_anchor(line: Column, width: Column) -> Column:
    matches_width = ~F.col("is_blank") & field_count(line).eqNullSafe(width)
    is_quoted_anchor = line.rlike(_MID_FIELD_CLOSING_QUOTE_PATTERN) | (
        line.rlike(_WELL_FORMED_RECORD_PATTERN) & matches_width
    )
    return F.when(line.contains('"'), is_quoted_anchor).otherwise(matches_width)


def _with_line_flags(lines_df: DataFrame, is_anchor: Column) -> DataFrame:
    """Add the ``opens``, ``closes``, ``is_blank`` and ``is_anchor`` flags to each line.

    ``opens`` assumes that the line starts outside quotes, and ``closes`` that it starts inside them.
    """
    line = F.col("line")
    flags = {
        "opens": _ends_within_quotes(line),
        "closes": line.contains('"') & ~_ends_within_quotes(F.concat(F.lit('"'), line)),
        "is_blank": (line < "!") & (F.ltrim(line, F.lit(_BLANK_CHARS)) == ""),
    }
    return lines_df.withColumns(flags).withColumn("is_anchor", is_anchor)


def _resolve_chunk_boundaries(summaries_df: DataFrame) -> DataFrame:
    """Resolve each chunk's initial quote state, its line and record offsets, and the extent of its boundary records."""

    def with_preceding(df: DataFrame, **measures: Measure) -> DataFrame:
        return _with_preceding_aggregates(
            df, "file", ["piece", "stretch"], summaries_df, measures
        )

    # A chunk either resets the quote state to a fixed value, preserves it, or toggles it.
    open_if_outside = F.col("outside.ends_open")
    open_if_inside = F.col("within.ends_open")
    chunks_df = with_preceding(
        summaries_df, turns=total((open_if_outside & ~open_if_inside).cast("long"))
    )
    state_reset = F.struct(
        "piece",
        "stretch",
        (open_if_outside.cast("long") + F.col("turns")).alias("parity"),
    )
    state_reset = max_measure(F.when(open_if_outside == open_if_inside, state_reset))
    chunks_df = with_preceding(
        chunks_df, certain=state_reset, lines_before=total("lines")
    )
    in_quotes = F.expr(
        "(coalesce(certain.parity, 0) + turns) % 2 = 1 AND within.head_lines > 0"
    )
    state_columns = {
        "is_within": in_quotes,
        "totals": F.when(in_quotes, F.col("within")).otherwise(F.col("outside")),
    }
    chunks_df = chunks_df.withColumns(state_columns).select(
        *"file piece stretch lines lines_before any_opens is_within totals.*".split()
    )

    tail_start = F.expr(
        "if(head_lines < lines, lines_before + lines - tail_lines, NULL)"
    )
    chunks_df = with_preceding(
        chunks_df,
        records_before=total("records"),
        lines_before_head=max_measure(tail_start),
    )
    open_lines = (
        F.col("lines_before")
        + F.col("lines")
        - F.coalesce(tail_start, "lines_before_head")
    )
    return _with_line_numbers(
        _with_trailing_record_ends(chunks_df, summaries_df), summaries_df
    ).select(
        *"file piece stretch lines lines_before records records_before line_no_before any_opens".split(),
        *"is_within lines_before_head tail_last_line tail_is_open".split(),
        F.when(F.col("ends_open"), open_lines).otherwise(0).alias("open_lines"),
    )


def _with_trailing_record_ends(
    chunks_df: DataFrame, key_source: DataFrame
) -> DataFrame:
    """Add the last line of the record left open by each chunk, and whether its quote is still unclosed there."""
    end_expr = "struct(lines_before + head_lines AS line, NOT is_within OR head_ends_open AS is_open)"
    record_end = F.expr(f"if(head_lines = lines AND ends_open, NULL, {end_expr})")
    measures = {"ending": min_measure(record_end), "rest": total("lines")}
    lookahead_df = _with_preceding_aggregates(
        chunks_df, "file", [-F.col("piece"), -F.col("stretch")], key_source, measures
    )
    return lookahead_df.selectExpr(
        "*",
        "coalesce(ending.line, lines_before + lines + rest) AS tail_last_line",
        "coalesce(ending.is_open, true) AS tail_is_open",
    )


def _with_line_numbers(chunks_df: DataFrame, key_source: DataFrame) -> DataFrame:
    has_header = (F.col("records_before") == 0) & (F.col("records") > 0)
    global_key = {"table": F.col("file").isNotNull()}
    df = chunks_df.withColumns(
        {
            **global_key,
            "path": file_path(),
            "rows": F.col("records") - has_header.cast("long"),
        }
    )
    order_by = [F.regexp_replace("path", "[^/]*$", ""), "path", "piece", "stretch"]
    counts_df = _with_preceding_aggregates(
        df,
        "table",
        order_by,
        key_source.withColumns(global_key),
        {"rows_before": total("rows")},
    )
    return counts_df.withColumn(
        "line_no_before", F.expr("rows_before - int(records_before = 0)")
    )


def _with_preceding_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    key_source: DataFrame,
    measures: dict[str, Measure],
) -> DataFrame:
    return with_running_measures(
        df, [key], order_by, measures, key_source=key_source
    ).fillna(0, list(measures))
