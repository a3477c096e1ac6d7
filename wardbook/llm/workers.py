"""Helpers for running NumPy and Arrow code in Spark tasks: shipping it to executors and limiting batch sizes."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardbook.sources.scratch import new_scratch_path

BATCH_BYTES = 4 << 20

# A text UDF's intermediate arrays are about twenty times the size of its input.
CHUNK_BYTES = 3 << 19

_ARCHIVE_NAME = "wardbook.zip"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once, and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    archive_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        f"{new_scratch_path(spark)}/{_ARCHIVE_NAME}"
    )
    file_system = archive_path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = file_system.create(archive_path)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(
        file_system.makeQualified(archive_path).toUri().toString()
    )


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``compute`` to whole texts in chunks of about 1-2 MB, treating null as empty."""
    prepare_workers(spark)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                compute(texts[chunk].fill_null(""))
                for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
            ]
        )
        release_memory()
        return results

    return F.arrow_udf(process_texts, result_type)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark reuses Python workers, so each would otherwise hold its peak memory in later stages, alongside a full JVM.
    """
    pa.default_memory_pool().release_unused()
    if trim := _heap_trimmer():
        trim(ctypes.c_size_t(0))


def iter_chunk_slices(texts: pa.Array, size: int = 2 * BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows, each with at most ``size`` bytes of text excluding its last row."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_by_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, and return the flattened words and each text's offsets into them."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(pa.array(is_word)),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all non-null texts, and each text's offsets into them."""
    encoded = texts.cast(pa.large_binary())
    _, offsets, data = encoded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(encoded) + 1, 8 * encoded.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@cache
def _heap_trimmer() -> Callable | None:
    """Return ``malloc_trim``, or None if it is unavailable. Only glibc provides it."""
    return (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )
