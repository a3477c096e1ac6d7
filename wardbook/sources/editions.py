"""Publish multi-part outputs atomically as versioned editions.

Each run writes a new numbered folder and commits it by writing a manifest last. The current edition is the
highest-numbered one with a manifest, so an interrupted run leaves the previous edition intact. Nothing is deleted
here: older editions and folders without a manifest may be expired separately. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from wardbook.sources import files

MANIFEST_FILENAME = "manifest.json"

_EDITION_PATTERN = re.compile(r"edition-(\d+)")


def create_edition(spark: SparkSession, root: str) -> str:
    """Create the folder for the next edition under ``root`` and return its path."""
    folder = _edition_path(root, max(_list_edition_numbers(spark, root), default=0) + 1)
    files.make_folder(spark, folder)
    return folder


def complete_edition(spark: SparkSession, folder: str, manifest: dict) -> None:
    """Commit ``folder`` as the current edition by writing its manifest."""
    files.write_text(
        spark, f"{folder}/{MANIFEST_FILENAME}", json.dumps(manifest, indent=1)
    )


def get_latest_edition(spark: SparkSession, root: str) -> tuple[str, dict]:
    """Return the folder and manifest of the latest complete edition in ``root``, or of ``root`` if it is an edition."""
    for folder in (
        root.rstrip("/"),
        *(
            _edition_path(root, number)
            for number in sorted(_list_edition_numbers(spark, root))[::-1]
        ),
    ):
        if files.exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
            return folder, json.loads(
                files.read_text(spark, f"{folder}/{MANIFEST_FILENAME}")
            )
    raise FileNotFoundError(f"no complete edition in {root}")


def _list_edition_numbers(spark: SparkSession, root: str) -> list[int]:
    return [
        int(match[1])
        for match in map(_EDITION_PATTERN.fullmatch, files.list_children(spark, root))
        if match
    ]


def _edition_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/edition-{number:06d}"
