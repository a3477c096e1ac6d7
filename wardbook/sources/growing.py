"""A streaming source that tails append-only files.

Spark's built-in file source reads each file once and ignores later appends. This source tracks, per file,
the byte offset just past the last complete line. The range between two offsets is divided into splits, and
each task reads the lines that start in its split. A backlog is processed in bounded micro-batches, so an
interruption loses little work. Files are opened through Arrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import json
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SPLIT_BYTES = 64 << 20
BATCH_BYTES = 4_096 * SPLIT_BYTES

_BLOCK_BYTES = 4 << 20
_TAIL_BYTES = 64 << 10

# Pickle this module by value so that Spark's Python workers don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_appended_lines(
    spark: SparkSession,
    paths: Mapping[str, str],
    taken: Mapping[str, int],
    piece_bytes: int = SPLIT_BYTES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream each ``line`` of the files at ``paths`` once, as soon as its line terminator is written.

    ``file`` is the key in ``paths``, ``piece`` is the split's start offset, and the ``taken`` column is the
    batch's end offset in that file. A missing file is treated as empty. If a file shrinks, or is shorter than
    the offset consumed by previous runs (the ``taken`` argument), the query fails before any offset is logged.
    Each batch contains the lines that start within the next ``batch_bytes`` of each file.
    """
    if min(piece_bytes, batch_bytes) < 1:
        raise ValueError("a piece and a batch need at least one byte")
    spark.dataSource.register(GrowingFilesDataSource)
    size_options = {"piece_bytes": piece_bytes, "batch_bytes": batch_bytes}
    options = {
        "uris": json.dumps(dict(paths)),
        "taken": json.dumps(dict(taken)),
        **size_options,
    }
    lines_df = (
        spark.readStream.format(GrowingFilesDataSource.name()).options(**options).load()
    )
    return lines_df.withColumn("line", lines_df["line"].cast("string"))


class GrowingFilesDataSource(DataSource):
    """The Python data source used by ``read_appended_lines``."""

    @classmethod
    def name(cls) -> str:
        return "wardbook_growing_files"

    def schema(self) -> str:
        return "file string, piece bigint, taken bigint, line binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        uris = json.loads(self.options["uris"])
        offsets = json.loads(self.options["taken"])
        return AppendedLinesStreamReader(
            uris,
            offsets,
            int(self.options["piece_bytes"]),
            int(self.options["batch_bytes"]),
        )


@dataclass
class FileSplit(InputPartition):
    """The byte range ``[start, stop)`` of a file, within a batch that covers ``[first, taken)``."""

    file: str
    start: int
    stop: int
    first: int
    taken: int


class AppendedLinesStreamReader(DataSourceStreamReader):
    """Plans micro-batches from file sizes and trailing bytes, and reads each split in its own task."""

    def __init__(
        self,
        uris: Mapping[str, str],
        taken: Mapping[str, int],
        piece_bytes: int,
        batch_bytes: int = BATCH_BYTES,
    ):
        self.uris = uris
        self.piece_bytes = piece_bytes
        self.batch_bytes = batch_bytes
        self.offsets = {name: taken.get(name, 0) for name in uris}

    def initialOffset(self) -> dict:
        return dict.fromkeys(self.uris, 0)

    def latestOffset(self) -> dict:
        self.offsets = {
            name: _find_batch_end_offset(uri, self.offsets[name], self.batch_bytes)
            for name, uri in self.uris.items()
        }
        return self.offsets

    def partitions(self, start: dict, end: dict) -> list[FileSplit]:
        # After a restart Spark replays the last logged batch, and the next batch must resume from its end offsets.
        self.offsets = {
            name: max(offset, end.get(name, 0)) for name, offset in self.offsets.items()
        }
        return [
            FileSplit(
                name,
                split_start,
                min(split_start + self.piece_bytes, batch_end),
                start.get(name, 0),
                batch_end,
            )
            for name, batch_end in end.items()
            for split_start in range(start.get(name, 0), batch_end, self.piece_bytes)
        ]

    def read(self, partition: FileSplit) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(self.uris[partition.file])
        metadata = {
            "file": partition.file,
            "piece": partition.start,
            "taken": partition.taken,
        }
        with io.BufferedReader(file_system.open_input_file(path)) as file:
            file.seek(max(partition.start - 1, partition.first))
            if partition.start > partition.first:
                file.readline()
            while (offset := file.tell()) < partition.stop:
                block = (
                    file.read(min(partition.stop - offset, _BLOCK_BYTES) - 1)
                    + file.readline()
                )
                if not block.endswith(b"\n"):
                    raise _file_truncated_error(path, partition.taken)
                text = block[:-1] if offset else block[:-1].removeprefix(BOM_UTF8)
                lines = pc.split_pattern(pa.array([text], pa.binary()), b"\n").flatten()
                columns = {
                    name: pa.repeat(value, len(lines))
                    for name, value in metadata.items()
                }
                yield pa.record_batch({**columns, "line": lines})


def _find_batch_end_offset(uri: str, start_offset: int, batch_bytes: int) -> int:
    """Return the end offset of the last complete line that starts within ``batch_bytes`` after ``start_offset``."""
    file_system, path = _resolve_filesystem(uri)
    size = file_system.get_file_info(path).size or 0
    if size < start_offset:
        raise _file_truncated_error(path, start_offset)
    if size > start_offset:
        with file_system.open_input_file(path) as file:
            for start in range(start_offset + batch_bytes - 1, size, _TAIL_BYTES):
                if (
                    newline_index := file.read_at(
                        min(_TAIL_BYTES, size - start), start
                    ).find(b"\n")
                ) >= 0:
                    return start + newline_index + 1
            for stop in range(size, start_offset, -_TAIL_BYTES):
                start = max(stop - _TAIL_BYTES, start_offset)
                if (
                    newline_index := file.read_at(stop - start, start).rfind(b"\n")
                ) >= 0:
                    return start + newline_index + 1
    return start_offset


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop doesn't escape spaces in local paths, and Arrow rejects URIs with unescaped spaces.
    return (
        (LocalFileSystem(), uri.removeprefix("file:"))
        if uri.startswith("file:")
        else FileSystem.from_uri(uri)
    )


def _file_truncated_error(path: str, taken: int) -> ValueError:
    return ValueError(
        f"{path} has become shorter than the {taken} bytes that were taken in"
    )
