"""Array and map literals as column expressions.

Each is passed to Spark as a single JSON string, which the optimizer constant-folds. Using one
``lit`` per entry would cost several JVM calls for every entry.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def string_map(entries: Mapping[str, str]) -> Column:
    """Build a ``map<string, string>`` literal."""
    return F.from_json(F.lit(json.dumps(dict(entries))), "map<string, string>")
