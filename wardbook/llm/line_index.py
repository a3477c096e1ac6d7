"""An LSM-style index of the line hashes seen in a corpus, stored as levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash, so a batch can be sort-merge joined with it without
shuffling the run. Every batch adds a level-0 run, and ``fanout`` runs of one level are compacted into one
run of the next. After n batches there are O(log n) runs, and each hash has been rewritten O(log n) times.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.sizing import get_shuffle_partitions, create_small_dataframe
from wardbook.sources.files import (
    list_children,
    exists,
    qualify_path,
    read_text,
    write_text,
)

HASH_COLUMNS = ["hash_high", "hash_low"]

_SCHEMA = "hash_high bigint, hash_low bigint, n_documents bigint, keeper bigint"
_RUN_NAME_PATTERN = re.compile(
    r"batches_(\d+)_to_(\d+)_in_(\d+)_buckets_(?:([^_]+)_)?[^_]+"
)


@dataclass(frozen=True)
class IndexRun:
    """A stored run containing the hashes of batches ``start`` (inclusive) to ``stop`` (exclusive).

    A single-batch run carries that batch's ``label``, if any.
    """

    start: int
    stop: int
    buckets: int
    label: str | None
    path: str


class LineIndex:
    """A persistent index from each line hash to its document count and owning document.

    All state is stored in ``folder``, so a later session can add more batches. Concurrent writers are not supported.
    Runs are immutable and never deleted; reads skip those that are incomplete or superseded by compaction.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fanout = fanout

    def runs(self, n_batches: float = math.inf) -> list[IndexRun]:
        """Return the active runs as of the first ``n_batches`` batches, oldest and largest first."""
        active_runs: list[IndexRun] = []
        for run in sorted(self._finished(), key=lambda run: (run.start, -run.stop)):
            if run.stop <= n_batches and (
                not active_runs or run.start >= active_runs[-1].stop
            ):
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, label: str | None = None) -> int:
        """Add a batch of ``doc_id`` and hash rows and return its 1-based position.

        The documents must not appear in any earlier batch. Each new hash is assigned to the largest
        id that contains it; existing hashes only have their count increased. This is a no-op if an
        earlier batch had the same ``label``, which must be alphanumeric.
        """
        if label and (
            matching_runs := [run for run in self._finished() if run.label == label]
        ):
            return matching_runs[0].stop
        runs = self.runs()
        batch_number, n_buckets = (
            (runs[-1].stop, runs[-1].buckets)
            if runs
            else (0, get_shuffle_partitions(self.spark))
        )
        hash_doc_pairs = lines.select(
            *HASH_COLUMNS, F.col("doc_id").cast("long").alias("keeper")
        ).distinct()
        batch = _merge_index_parts(
            [hash_doc_pairs.withColumn("n_documents", F.lit(1))]
        ).repartition(n_buckets, *HASH_COLUMNS)
        new_hashes = batch
        for run in runs:
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), HASH_COLUMNS, "left_anti"
            )
        entries = (
            _merge_index_parts([batch.drop("keeper"), new_hashes.drop("n_documents")])
            if runs
            else batch
        )
        self._write(entries, batch_number, batch_number + 1, n_buckets, label)
        self._compact()
        return batch_number + 1

    def entries(self, n_batches: float = math.inf) -> DataFrame:
        """Return one row per hash, with its ``n_documents`` and ``keeper``, as of the first ``n_batches`` batches."""
        return _merge_index_parts(
            [self._read(run) for run in self.runs(n_batches)]
            or [create_small_dataframe(self.spark, [], _SCHEMA)]
        )

    def pinned(self, fingerprint: str, boundaries: list[int]) -> list[int]:
        """Return the saved batch boundaries for a delivery, saving ``boundaries`` on the first attempt."""
        path = f"{self.folder}/delivery_{fingerprint}.json"
        if not exists(self.spark, path):
            write_text(self.spark, path, json.dumps(boundaries))
        return json.loads(read_text(self.spark, path))

    def _finished(self) -> list[IndexRun]:
        return [
            IndexRun(*map(int, match.groups()[:3]), match[4], f"{self.folder}/{name}")
            for name in list_children(self.spark, self.folder)
            if (match := _RUN_NAME_PATTERN.fullmatch(name))
            and exists(self.spark, f"{self.folder}/{name}/_SUCCESS")
        ]

    def _compact(self) -> None:
        """Compact every full level, merging cascading compactions in a single pass."""
        runs = self.runs()
        stop, span = runs[-1].stop, 1
        while stop % (span * self.fanout) == 0:
            span *= self.fanout
        runs_to_merge = [run for run in runs if run.start >= stop - span]
        if len(runs_to_merge) > 1:
            self._write(
                _merge_index_parts([self._read(run) for run in runs_to_merge]),
                runs_to_merge[0].start,
                stop,
                runs_to_merge[0].buckets,
            )

    def _write(
        self,
        entries: DataFrame,
        start: int,
        stop: int,
        n_buckets: int,
        label: str | None = None,
    ) -> None:
        table_name = "_".join(
            filter(
                None,
                (
                    f"batches_{start}_to_{stop}_in_{n_buckets}_buckets",
                    label,
                    uuid.uuid4().hex,
                ),
            )
        )
        writer = (
            entries.repartition(n_buckets, *HASH_COLUMNS)
            .write.bucketBy(n_buckets, *HASH_COLUMNS)
            .sortBy(*HASH_COLUMNS)
        )
        # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
        writer.saveAsTable(
            table_name,
            "parquet",
            path=qualify_path(self.spark, f"{self.folder}/{table_name}"),
        )
        self.spark.sql(f"DROP TABLE {table_name}")

    def _read(self, run: IndexRun) -> DataFrame:
        # Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        table_name = f"line_run_{uuid.uuid4().hex}"
        bucket_columns = ", ".join(HASH_COLUMNS)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_SCHEMA}) USING parquet "
            f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {run.buckets} BUCKETS LOCATION {{path}}",
            path=qualify_path(self.spark, run.path),
        )
        try:
            # Spark 4.1 plans a union of bucketed scans per bucket, but only executes it that way if the
            # inputs are row-based rather than columnar. This always-true filter forces row-based output.
            return self.spark.table(table_name).where(F.col("n_documents") > 0)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def _merge_index_parts(parts: Sequence[DataFrame]) -> DataFrame:
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
    return combined.groupBy(*HASH_COLUMNS).agg(
        F.sum("n_documents").alias("n_documents"), F.max("keeper").alias("keeper")
    )
