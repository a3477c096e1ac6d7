"""Upserts and deletes on plain Parquet, for clusters without a transactional table format.

A table is a folder of numbered versions. A version is committed once Spark writes its ``_SUCCESS`` marker,
so an interrupted write leaves either the old table or the new one. Each version has a folder for every
partition it modifies. Most are deltas containing only changed rows; a partition is periodically compacted
into a full snapshot to bound its read cost. Concurrent writers are not supported. Old versions are never
deleted, but a partition's folders that predate its latest snapshot can safely be expired.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.operators.joins import latest_per_key
from wardbook.operators.sizing import get_shuffle_partitions, create_small_dataframe
from wardbook.sources import files

DELETED_COLUMN = "is_deleted"

# Some clusters disable the _SUCCESS marker, which would leave every version uncommitted.
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d{10})-in(\d+)(?:-(\w+))?")
_PARTITION_FOLDER_PATTERN = re.compile(r"piece=(\d+)-(full|changes)")


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint that identifies an input batch by its ``line_no`` values."""
    line_no = F.col("line_no")
    summary = df.agg(
        F.count(line_no), F.min(line_no), F.max(line_no), F.bit_xor(F.xxhash64(line_no))
    ).first()
    return hashlib.sha256(repr(tuple(summary)).encode()).hexdigest()[:24]


@dataclass(frozen=True)
class TableVersion:
    """A committed table version, with an optional label that identifies its input."""

    number: int
    partitions: int
    label: str | None = None

    @property
    def folder(self) -> str:
        """The name of the version's folder."""
        name = f"{self.number:010d}-in{self.partitions}"
        return f"{name}-{self.label}" if self.label else name


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path`` with one row per value of ``keys``, using null-safe key equality.

    Rows are hash-partitioned by the first key. The partition count is fixed to the shuffle partition
    count of the session that wrote the first version.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    pieces_per_partition: int = 16

    def versions(self) -> list[TableVersion]:
        """Return all committed versions, oldest first."""
        return list(self._newest_first())[::-1]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were before version ``before``."""
        return self._current(self._live_pieces(before).values())

    def read_matching(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only rows whose first key appears in ``df``, pruning all other partitions."""
        keys_df = df.select(self.keys[0]).distinct()
        num_partitions = self._partition_count()
        live_paths = self._live_pieces(before, self._partitions_of(df, num_partitions))
        return self._current(live_paths.values()).join(
            keys_df, self.keys[0], "left_semi"
        )

    def upsert(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        label: str | None = None,
    ) -> int:
        """Upsert ``changes_df``, which must have at most one row per key, and return the new version number.

        A row whose optional ``is_deleted`` column is true deletes its key. Streaming writers pass the batch
        ID as ``version``, so that a batch replayed after a restart overwrites its previous attempt.
        """
        latest_version = next(
            (committed.number for committed in self._newest_first()), -1
        )
        new_version = TableVersion(
            latest_version + 1 if version is None else version,
            self._partition_count(),
            label,
        )
        if new_version.number < latest_version:
            raise ValueError(
                f"{self.path} is already at version {latest_version}; refusing to write version {new_version.number}"
            )
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, F.lit(False))
        versioned_df = changes_df.withColumn("_version", F.lit(new_version.number))
        df = versioned_df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._stored_schema())
        )

        live_paths = self._live_pieces(new_version.number)
        to_compact = {
            partition_id: paths
            for partition_id, paths in live_paths.items()
            if len(paths) >= self.pieces_per_partition
        }
        if to_compact:
            # Keep tombstones for one more compaction, so that a partition with all rows deleted still gets a snapshot.
            stored_df = self._rows(
                path for paths in to_compact.values() for path in paths
            )
            is_expired_tombstone = F.col(DELETED_COLUMN) & F.col(
                "_metadata.file_path"
            ).rlike("-full/[^/]*$")
            df = latest_per_key(
                stored_df.where(~is_expired_tombstone).unionByName(df),
                self.keys,
                "_version",
            )
        partition = self._partition(new_version.partitions).cast("int")
        write_type = F.when(
            partition.isin(*(live_paths.keys() - to_compact.keys())), "changes"
        ).otherwise("full")
        output_df = df.withColumn("piece", F.concat_ws("-", partition, write_type))
        # Stateful streaming queries run without adaptive query execution. The hint would be ignored, and
        # every task would write a file to every partition.
        aqe_enabled = (
            output_df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower()
            == "true"
        )
        output_df = (
            output_df.hint("rebalance", "piece")
            if aqe_enabled
            else output_df.repartitionById(new_version.partitions, partition)
        )
        writer = output_df.write.options(
            **{_SUCCESS_MARKER_SETTING: "true"}, partitionOverwriteMode="static"
        )
        writer.parquet(
            f"{self.path}/{new_version.folder}", mode="overwrite", partitionBy="piece"
        )
        return new_version.number

    def _newest_first(self, before: int | None = None) -> Iterator[TableVersion]:
        for match in filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                reversed(files.list_children(self.spark, self.path)),
            ),
        ):
            version = TableVersion(int(match[1]), int(match[2]), match[3])
            is_in_range = before is None or version.number < before
            if is_in_range and files.exists(
                self.spark, f"{self.path}/{version.folder}/_SUCCESS"
            ):
                yield version

    def _partition_count(self) -> int:
        return next(
            (version.partitions for version in self._newest_first()),
            get_shuffle_partitions(self.spark),
        )

    def _partition(self, num_partitions: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast("string")), F.lit(num_partitions)
        )

    def _partitions_of(self, df: DataFrame, num_partitions: int) -> set[int]:
        return {
            partition_id
            for (partition_id,) in df.select(self._partition(num_partitions))
            .distinct()
            .collect()
        }

    def _live_pieces(
        self, before: int | None, partition_ids: Iterable[int] | None = None
    ) -> dict[int, list[str]]:
        """Map each requested partition (all by default) to the paths of its latest snapshot and later deltas."""
        pending_ids = set(
            range(self._partition_count()) if partition_ids is None else partition_ids
        )
        live_paths = defaultdict(list)
        for version in self._newest_first(before):
            folder = f"{self.path}/{version.folder}"
            for match in filter(
                None,
                map(
                    _PARTITION_FOLDER_PATTERN.fullmatch,
                    files.list_children(self.spark, folder),
                ),
            ):
                if int(match[1]) in pending_ids:
                    live_paths[int(match[1])].append(f"{folder}/{match[0]}")
                if match[2] == "full":
                    pending_ids.discard(int(match[1]))
            if not pending_ids:
                break
        return live_paths

    def _current(self, partition_paths: Iterable[list[str]]) -> DataFrame:
        partition_paths = list(partition_paths)
        if not partition_paths:
            return create_small_dataframe(self.spark, [], self.schema)
        df = self._rows(path for paths in partition_paths for path in paths)
        if any(len(paths) > 1 for paths in partition_paths):
            df = latest_per_key(df, self.keys, "_version")
        return df.where(~F.col(DELETED_COLUMN)).select(
            *StructType.fromDDL(self.schema).names
        )

    def _rows(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).parquet(*paths)

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.schema}, {DELETED_COLUMN} boolean, _version bigint"
        )
