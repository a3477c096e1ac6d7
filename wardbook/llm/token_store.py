"""Store a tokenised corpus as one sequence of token ids, split across files that tasks write in parallel.

A store is a folder containing the token files and a Parquet ``manifest``. Each task attempt uses unique
file names, and Spark commits only the manifest rows of successful attempts, so losing an executor
leaves at most an orphaned file.
"""

from __future__ import annotations

import os
import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardbook.llm.direct_codes import TokenFile, pack
from wardbook.llm.segments import SegmentEncoder
from wardbook.llm.workers import (
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    prepare_workers,
)
from wardbook.operators.numbering import with_running_totals
from wardbook.operators.sizing import get_shuffle_partitions
from wardbook.sources.files import exists, qualify_path
from wardbook.sources.scratch import materialize

TOKENS_PER_FILE = 4 << 20

_WRITTEN_FILES_SCHEMA = "number int, file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, n_bytes long"
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: Path | str,
    end_id: int,
    by_word: bool = False,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, write the token ids by ascending ``doc_id``, and return the manifest.

    ``tokenizer`` is the path to a ``tokenizers`` library file, and ``folder`` must not exist yet. A file is
    closed once it reaches ``tokens_per_file``; documents are never split. ``by_word`` encodes each distinct
    word only once, which is several times faster. It is correct only for a tokenizer that drops whitespace
    and never merges punctuation with a preceding letter.

    A null or empty text is stored as just ``end_id``. Null document ids sort first, and rows with duplicate ids
    are all stored, ordered by text. An empty corpus produces an empty store. Other columns aren't stored.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists; choose another folder for the token store"
        )
    prepare_workers(spark)
    folder, definition = qualify_path(spark, folder), spark.sparkContext.broadcast(
        Path(tokenizer).read_bytes()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_batches(batches, _encoder(definition.value, by_word), end_id)
        for file_index, chunks in enumerate(
            _group_parts_by_file(encoded, tokens_per_file)
        ):
            yield _write_file(folder, file_index, chunks)

    df = docs.select(F.col("doc_id").cast("long"), "text")
    # A text prefix lets range partitioning split a skewed id, such as null, while keeping the sampled keys small.
    ordered = df.repartitionByRange(
        "doc_id", F.substring("text", 1, 64)
    ).sortWithinPartitions("doc_id", "text")
    file_stats = materialize(
        ordered.mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA).withColumn(
            "task", F.spark_partition_id()
        )
    )
    manifest = with_running_totals(
        file_stats, ["task", "number"], {"start": F.col("n_tokens")}
    ).drop("task", "number")
    manifest.withColumn("start", F.col("start") - F.col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per ``file``, with its global token offset ``start``, document id range and sizes."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset ``start`` and token ``ids``.

    With ``as_bytes``, ``ids`` is a binary column of little-endian uint32 values, as data loaders expect, not an array.
    """
    prepare_workers(spark)
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_input_file(folder, entry["file"]) as source:
                yield from _read_document_batches(
                    TokenFile(source), entry["start"], as_bytes
                )

    files = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark), "start")
    )
    return files.mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}",
    )


def read_tokens(spark: SparkSession, folder: str, start: int, stop: int) -> np.ndarray:
    """Read the token ids in the global range ``[start, stop)``, clipped to the bounds of the store."""
    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    chunks = [np.empty(0, np.uint32)]
    for entry in (
        read_manifest(spark, folder).where(overlaps).orderBy("start").collect()
    ):
        with _open_input_file(qualify_path(spark, folder), entry.file) as source:
            chunks.append(
                TokenFile(source).tokens(
                    max(start - entry.start, 0), min(stop - entry.start, entry.n_tokens)
                )
            )
    return np.concatenate(chunks)


@lru_cache(maxsize=1)
def _encoder(definition: bytes, by_word: bool) -> SegmentEncoder:
    # A task has one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_boundary = np.zeros((256, 256), bool)
    if by_word:
        is_boundary[:, list(b" \n")] = is_boundary[ord("\n"), :] = True
        is_boundary[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True

    def encode(segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]

    return SegmentEncoder(is_boundary, encode)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encode: Callable, end_id: int
) -> Iterator[tuple]:
    """Yield (document ids, token counts, flattened token ids) for each chunk of documents."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            token_ids, offsets = encode(batch["text"][chunk].fill_null(""))
            yield batch["doc_id"][chunk], np.diff(offsets) + 1, np.insert(
                token_ids, offsets[1:], end_id
            )


def _group_parts_by_file(
    chunks: Iterable[tuple], tokens_per_file: int
) -> Iterator[list[tuple]]:
    """Regroup encoded chunks by output file. A file ends with the document that reaches ``tokens_per_file``."""
    buffer, remaining = [], tokens_per_file
    for doc_ids, lengths, token_ids in chunks:
        while len(token_ids) >= remaining:
            ends = np.cumsum(lengths)
            n_docs = int(np.searchsorted(ends, remaining)) + 1
            yield [
                *buffer,
                (doc_ids[:n_docs], lengths[:n_docs], token_ids[: ends[n_docs - 1]]),
            ]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            token_ids = token_ids[ends[n_docs - 1] :]
            buffer, remaining = [], tokens_per_file
        buffer.append((doc_ids, lengths, token_ids))
        remaining -= len(token_ids)
    if remaining < tokens_per_file:
        yield buffer


def _write_file(folder: str, file_index: int, chunks: list[tuple]) -> pa.RecordBatch:
    doc_ids, lengths, token_ids = zip(*chunks)
    doc_ids = pa.concat_arrays(doc_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    content = pack(doc_ids, offsets, np.concatenate(token_ids))
    name = f"tokens-{uuid.uuid4().hex}.dac"
    file_system, root = _resolve_filesystem(folder)
    file_system.create_dir(root)
    with file_system.open_output_stream(f"{root}/{name}") as file:
        file.write(content)
    stats = (
        doc_ids[0].as_py(),
        doc_ids[-1].as_py(),
        len(doc_ids),
        offsets[-1],
        len(content),
    )
    columns = [
        pa.array([file_index], pa.int32()),
        pa.array([name]),
        *(pa.array([stat], pa.int64()) for stat in stats),
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in _WRITTEN_FILES_SCHEMA.split(",")]
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style folder URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe="/:@"))


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    file_system, root = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{root}/{name}")


def _read_document_batches(
    file: TokenFile, start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    doc_ids, offsets = file.doc_ids(), file.offsets()
    batch_boundaries = np.flatnonzero(np.diff(offsets[:-1] // _TOKENS_PER_READ)) + 1
    for start_doc, stop_doc in pairwise(
        [0, *batch_boundaries.tolist(), file.n_documents]
    ):
        doc_offsets = offsets[start_doc : stop_doc + 1]
        tokens, relative_offsets = (
            file.tokens(int(doc_offsets[0]), int(doc_offsets[-1])),
            doc_offsets - doc_offsets[0],
        )
        if as_bytes:
            ids = pa.array(
                [
                    tokens[begin:end].tobytes()
                    for begin, end in pairwise(relative_offsets)
                ],
                pa.binary(),
            )
        else:
            ids = to_list_array(tokens.view(np.int32), relative_offsets)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start_doc:stop_doc],
                "start": start + doc_offsets[:-1],
                "ids": ids,
            }
        )
