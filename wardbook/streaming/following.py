"""Tail the append-only files of an export, ingesting each new row exactly once.

A micro-batch contains the lines appended since the previous one and is parsed in parallel, like any CSV file.
If its last record ends inside quotes, that record is carried over and prepended to the next batch, so
no byte is read twice. Each batch writes only to its own partitions and writes its progress file last, so on
restart it is either skipped or fully reprocessed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.literals import string_map
from wardbook.operators.sizing import create_small_dataframe
from wardbook.session import run_concurrently
from wardbook.sources import files
from wardbook.sources.delimited import with_parse_outcomes
from wardbook.sources.extracts import get_extract_codec
from wardbook.sources.growing import BATCH_BYTES, SPLIT_BYTES, read_appended_lines
from wardbook.sources.positional import (
    PLAIN_EXPORT,
    Export,
    as_table,
    header_width,
    require_width,
    stored_records,
)
from wardbook.sources.records import CsvRecords, find_records
from wardbook.sources.salvage import LOADED, QUARANTINE_COLUMNS


@dataclass(frozen=True)
class FileProgress:
    """Read progress for one file: bytes consumed (``taken``), and counts of complete ``records`` and ``lines``.

    The header counts as a record and has ``width`` fields. Another ``held_lines`` lines belong to an incomplete record.
    """

    taken: int = 0
    records: int = 0
    lines: int = 0
    held_lines: int = 0
    width: int = 0


def start_tailing(
    spark: SparkSession,
    folder: str,
    output: str,
    export: Export = PLAIN_EXPORT,
    interval: str = "1 minute",
    piece_bytes: int = SPLIT_BYTES,
    batch_bytes: int = BATCH_BYTES,
    recover: bool = False,
) -> StreamingQuery:
    """Ingest rows appended to the export in ``folder`` into ``output/NAME.parquet``, once per ``interval``.

    Each path in ``export`` must be a single file. An append may end mid-record; a record is ingested once its line
    terminator arrives. ``line_no`` is a row's position in its file. Records with too few fields are padded, and
    those with too many go to ``output/quarantine.parquet``. The query fails if a file has too few columns or is
    truncated. Each batch reads at most about ``batch_bytes`` per file.

    An export run that crashes inside a quoted value leaves an unclosed quote that would absorb the next run's rows.
    With ``recover``, the truncated record is quarantined as soon as the start of another record is detected.
    """
    tailer = _ExportTailer(
        spark, folder.rstrip("/"), output.rstrip("/"), export, recover
    )
    tailer.refuse_other_tables()
    start_offsets = {
        name: progress.taken for name, progress in tailer.latest_progress().items()
    }
    lines_df = read_appended_lines(
        spark, tailer.paths(), start_offsets, piece_bytes, batch_bytes
    )
    writer = lines_df.writeStream.foreachBatch(tailer.take_in).trigger(
        processingTime=interval
    )
    return writer.option("checkpointLocation", f"{tailer.state}/checkpoint").start()


def catch_up(
    spark: SparkSession,
    folder: str,
    output: str,
    export: Export = PLAIN_EXPORT,
    piece_bytes: int = SPLIT_BYTES,
    batch_bytes: int = BATCH_BYTES,
    recover: bool = False,
) -> None:
    """Tail the export until all available data is ingested, then stop."""
    query = start_tailing(
        spark, folder, output, export, "0 seconds", piece_bytes, batch_bytes, recover
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_tailed_records(
    spark: SparkSession, output: str, export: Export = PLAIN_EXPORT
) -> DataFrame:
    """Return every row ingested so far as its ``table_name``, ``line_no`` and ``|``-delimited values."""
    existing_tables = [
        name for name in export if files.exists(spark, f"{output}/{name}.parquet")
    ]
    if not existing_tables:
        raise FileNotFoundError(f"nothing has been taken in to {output}")
    return stored_records(
        spark, output, {name: list(export[name][1]) for name in existing_tables}
    )


@dataclass(frozen=True)
class _ExportTailer:
    spark: SparkSession
    folder: str
    output: str
    export: Export
    recover: bool

    @property
    def state(self) -> str:
        return f"{self.output}/_following"

    def paths(self) -> dict[str, str]:
        return {
            name: files.qualify_path(self.spark, f"{self.folder}/{path}")
            for name, (path, _) in self.export.items()
        }

    def refuse_other_tables(self) -> None:
        if not files.exists(self.spark, f"{self.state}/checkpoint"):
            for path in (
                self.state,
                *(
                    f"{self.output}/{name}.parquet"
                    for name in (*self.export, "quarantine")
                ),
            ):
                if files.exists(self.spark, path):
                    raise FileExistsError(
                        f"{path} doesn't belong to this stream; choose another output folder"
                    )

    def latest_progress(self) -> dict[str, FileProgress]:
        progress_files = [
            name
            for name in files.list_children(self.spark, f"{self.state}/progress")
            if name.isdigit()
        ]
        return self._progress_after(int(progress_files[-1]) if progress_files else -1)

    def take_in(self, lines_df: DataFrame, batch_id: int) -> None:
        if files.exists(self.spark, self._note(batch_id)):
            return
        prev_progress = self._progress_after(batch_id - 1)
        if any(progress.held_lines for progress in prev_progress.values()):
            lines_df = lines_df.unionByName(
                self._held_lines(lines_df.sparkSession, batch_id - 1)
            )
        parsed, new_progress = self._examined(prev_progress, lines_df)

        record_no = F.col("record_no") + _progress_by_file(prev_progress, "records")
        first_line = F.col("first_line") + _progress_by_file(prev_progress, "lines")
        records_df = parsed.rows().withColumns(
            {"record_no": record_no, "line_no": record_no, "first_line": first_line}
        )
        is_incomplete = F.col("record_no") >= _progress_by_file(new_progress, "records")
        complete_df = with_parse_outcomes(
            records_df.where(~is_incomplete & (F.col("record_no") > 0)),
            _progress_by_file(new_progress, "width"),
        )
        updated_tables = [
            name
            for name in new_progress
            if new_progress[name].records > prev_progress[name].records
        ]
        outputs = self._routed(complete_df, updated_tables)
        if any(progress.held_lines for progress in new_progress.values()):
            outputs[f"{self.state}/held"] = records_df.where(is_incomplete).select(
                "file", "text"
            )
        codec = get_extract_codec(self.spark)

        def write_output(path: str) -> None:
            outputs[path].write.parquet(
                f"{path}/batch={batch_id}", mode="overwrite", compression=codec
            )

        run_concurrently(lines_df.sparkSession, write_output, outputs)
        progress_json = json.dumps(
            {name: asdict(progress) for name, progress in new_progress.items()}
        )
        files.write_text(self.spark, self._note(batch_id), progress_json)

    def _routed(self, records_df: DataFrame, tables: list[str]) -> dict[str, DataFrame]:
        """Return the new rows for ``tables`` and the quarantine table, keyed by output path."""
        is_valid = F.col("outcome").isin(*LOADED)
        file = F.col("file")
        outputs = {
            name: as_table(
                records_df.where((file == name) & is_valid), name, self.export[name][1]
            )
            for name in tables
        }
        malformed_df = records_df.where(~is_valid).withColumns(
            {"table_name": file, "file": string_map(self.paths())[file]}
        )
        outputs["quarantine"] = malformed_df.select(*QUARANTINE_COLUMNS)
        return {f"{self.output}/{name}.parquet": df for name, df in outputs.items()}

    def _examined(
        self, prev_progress: Mapping[str, FileProgress], lines_df: DataFrame
    ) -> tuple[CsvRecords, dict[str, FileProgress]]:
        """Parse a batch's lines into records and return them with the updated per-file progress."""
        parsed = find_records(lines_df)
        new_progress = self._advanced(prev_progress, parsed)
        if self.recover and parsed.any_joined:
            widths = [(name, progress.width) for name, progress in new_progress.items()]
            parsed = parsed.recovered(
                create_small_dataframe(
                    lines_df.sparkSession, widths, "file string, width int"
                )
            )
            new_progress = self._advanced(prev_progress, parsed)
        for name, progress in new_progress.items():
            if progress.held_lines > parsed.max_lines:
                raise ValueError(
                    f"{self.paths()[name]} has a quote that is open after {parsed.max_lines} lines"
                )
        return parsed, new_progress

    def _advanced(
        self, prev_progress: Mapping[str, FileProgress], parsed: CsvRecords
    ) -> dict[str, FileProgress]:
        end_offsets_df = parsed.lines.groupBy("file").agg(F.max("taken").alias("taken"))
        new_progress = dict(prev_progress)
        for stats in parsed.counts().join(end_offsets_df, "file").collect():
            previous = prev_progress[stats.file]
            new_progress[stats.file] = FileProgress(
                taken=max(previous.taken, stats.taken),
                records=previous.records + stats.records - bool(stats.open_lines),
                lines=previous.lines + stats.lines - stats.open_lines,
                held_lines=stats.open_lines,
                width=previous.width,
            )
        if new_files := [
            name
            for name in new_progress
            if new_progress[name].records and not prev_progress[name].records
        ]:
            headers_df = parsed.headers().where(F.col("file").isin(*new_files))
            for name, width in headers_df.select("file", header_width()).collect():
                require_width(width, self.paths()[name], name, self.export[name][1])
                new_progress[name] = replace(new_progress[name], width=width)
        return new_progress

    def _held_lines(self, spark: SparkSession, batch_id: int) -> DataFrame:
        incomplete_df = spark.read.schema("file string, text string").parquet(
            f"{self.state}/held/batch={batch_id}"
        )
        return incomplete_df.selectExpr(
            "file", "-1L AS piece", "0L AS taken", r"explode(split(text, '\n')) AS line"
        )

    def _progress_after(self, batch_id: int) -> dict[str, FileProgress]:
        saved_progress = (
            json.loads(files.read_text(self.spark, self._note(batch_id)))
            if batch_id >= 0
            else {}
        )
        return {
            name: FileProgress(**saved_progress.get(name, {})) for name in self.export
        }

    def _note(self, batch_id: int) -> str:
        return f"{self.state}/progress/{batch_id:010d}"


def _progress_by_file(progress: Mapping[str, FileProgress], field: str) -> Column:
    return string_map(
        {name: str(getattr(entry, field)) for name, entry in progress.items()}
    )[F.col("file")].cast("long")
