"""Compute and verify the sizes and SHA-256 checksums of the files in a folder.

Each file is hashed whole within one Spark task. Spark's ``_SUCCESS`` markers and ``.crc`` files are excluded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wardbook.sources import files


def compute_file_checksums(spark: SparkSession, folder: str) -> dict[str, dict]:
    """Return the ``bytes`` and ``sha256`` of every file, keyed by its path relative to ``folder``."""
    sizes = _get_file_sizes(spark, folder)
    digests = _compute_digests(spark, folder, sizes)
    return {
        name: {"bytes": size, "sha256": digests[name]} for name, size in sizes.items()
    }


def find_file_mismatches(
    spark: SparkSession,
    folder: str,
    expected: Mapping[str, dict],
    ignored: Collection[str] = (),
) -> dict[str, str]:
    """Verify ``folder`` against an earlier ``compute_file_checksums`` result.

    Returns each mismatched file with its status: ``missing``, ``extra``, ``cut`` (truncated) or ``altered``.
    """
    sizes = _get_file_sizes(spark, folder)
    digests = _compute_digests(
        spark, folder, {name: entry["bytes"] for name, entry in expected.items()}
    )

    def classify_mismatch(name: str) -> str | None:
        if name not in sizes or name not in expected:
            return "extra" if name in sizes else "missing"
        if sizes[name] < expected[name]["bytes"]:
            return "cut"
        return (
            None
            if {"bytes": sizes[name], "sha256": digests.get(name)} == expected[name]
            else "altered"
        )

    return {
        name: status
        for name in {*sizes, *expected}.difference(ignored)
        if (status := classify_mismatch(name))
    }


def _get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    def is_spark_metadata(name: str) -> bool:
        return name == "_SUCCESS" or (name.startswith(".") and name.endswith(".crc"))

    return {
        path: size
        for path, size in sorted(files.list_file_sizes(spark, folder))
        if not is_spark_metadata(path.split("/")[-1])
    }


def _compute_digests(
    spark: SparkSession, folder: str, expected_sizes: Mapping[str, int]
) -> dict[str, str]:
    """Return the SHA-256 digest of each file, keyed by relative path.

    Files above the largest expected size are never opened. Those the file system reports as corrupt get no digest.
    """
    contents = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, ignoreCorruptFiles=True)
        .load(folder)
    )
    files_to_hash = contents.where(
        F.col("length") <= max(expected_sizes.values(), default=0)
    )
    prefix = f"{files.qualify_path(spark, folder)}/"
    digests = files_to_hash.select("path", F.sha2("content", 256)).collect()
    empty_file_digests = {
        name: hashlib.sha256().hexdigest()
        for name, size in expected_sizes.items()
        if not size
    }
    return empty_file_digests | {
        path.removeprefix(prefix): digest for path, digest in digests
    }
