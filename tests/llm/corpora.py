"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from wardbook.operators.sizing import create_small_dataframe

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü zé".split()
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text in which word trigrams rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "One"),
    (904, "ÉCOLE école İ ß 😀 日本語 x\x00y z"),
    (905, generate_text(905, 60)),
    (905, generate_text(905, 60)),
    (905, generate_text(906, 60)),
    (None, generate_text(907, 60)),
    (None, None),
    (-(2**63), generate_text(908, 30_000)),
    (2**63 - 1, "x" * 50_000),
]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows, filling each extra column with its own name."""
    docs = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )
    return docs.withColumns({name: F.lit(name) for name in extra_columns})


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count rows per distinct combination of ``columns``, converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(to_hashable(row) for row in df.select(*columns).collect())


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return bool(
        re.search("EvalPython|InPandas|InArrow|ExistingRDD", get_physical_plan(df))
    )
