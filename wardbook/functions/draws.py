"""Deterministic pseudorandom sampling based on a hash of the row key.

``rand()`` can return different values when a task is retried or the data is repartitioned. These
functions use the MD5 digest of the key and a salt, so results are stable across reruns and executor
failures, differ between salts, and can be reproduced in any SQL engine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.literals import string_array

HASH_BITS = 48


def uniform_hash(key_columns: Sequence[str], salt: str) -> Column:
    """Hash the key columns and salt to a uniformly distributed integer of ``HASH_BITS`` bits."""
    digest = F.md5(
        F.concat_ws(
            ":", *(F.col(name).cast("string") for name in key_columns), F.lit(salt)
        )
    )
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("bigint")


def uniform_choice(
    key_columns: Sequence[str], salt: str, options: Sequence[str]
) -> Column:
    """Sample one of ``options`` with equal probability."""
    return F.get(
        string_array(options),
        (uniform_hash(key_columns, salt) % len(options)).cast("int"),
    )


def weighted_choice(
    key_columns: Sequence[str], salt: str, weights: Mapping[str, int]
) -> Column:
    """Sample a key of ``weights`` with probability proportional to its integer weight."""
    bucket = uniform_hash(key_columns, salt) % sum(weights.values())
    upper_bounds = accumulate(weights.values())
    return F.coalesce(
        *(
            F.when(bucket < bound, option)
            for option, bound in zip(weights, upper_bounds)
        )
    )
