"""SHA-256 digests of texts that are too large to fit in a single column value."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook.llm.workers import prepare_workers
from wardbook.sources.scratch import materialize


def store_parts(parts_df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Materialize one row per key and ``part``, replacing ``text_cols`` with their digests where ``n_parts`` is 1."""
    digests = {
        name: F.when(F.col("n_parts") == 1, F.sha2(name, 256)).otherwise(F.col(name))
        for name in text_cols
    }
    return materialize(parts_df.withColumns(digests))


def digest_parts(
    parts_df: DataFrame, key_col: str, text_cols: Sequence[str], separator: str = ""
) -> DataFrame:
    """Aggregate to one row per key, hashing the concatenated parts of each text column and summing the other columns.

    ``parts_df`` is the output of ``store_parts``, and ``text_cols`` must be non-null. Non-empty parts are
    joined with ``separator``. Partial digests can't be merged, so all parts of a key are streamed through
    a single task, which holds only one batch in memory at a time.
    """
    prepare_workers(parts_df.sparkSession)
    is_single_part = F.col("n_parts") == 1
    single_part_df = parts_df.where(is_single_part).drop("part", "n_parts")
    sum_cols = single_part_df.drop(key_col, *text_cols).columns
    schema = to_arrow_schema(single_part_df.schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(key_col)
        ):
            hashers, sums = {
                name: hashlib.sha256() for name in text_cols
            }, dict.fromkeys(sum_cols, 0)
            prefixes = dict.fromkeys(text_cols, "")
            for row in rows:
                sums = {name: sums[name] + row[name] for name in sum_cols}
                for name in filter(row.get, text_cols):
                    hashers[name].update((prefixes[name] + row[name]).encode())
                    prefixes[name] = separator
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{key_col: key, **sums, **digests}], schema
            )

    sorted_parts_df = (
        parts_df.where(~is_single_part)
        .repartition(key_col)
        .sortWithinPartitions(key_col, "part")
    )
    return single_part_df.union(
        sorted_parts_df.mapInArrow(hash_partition, single_part_df.schema)
    )
