"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.corpus import WHITE_SPACE, with_derived_columns
from wardbook.llm.workers import lengths_to_offsets, sum_by_offsets, make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_RESULT_SCHEMA = "best int, margin long, runner_up long"
# Compress in independent chunks, or a long text would match against itself instead of the dictionary.
_CHUNK_BYTES = 2048
# Without compressible padding, a short chunk would be stored raw and have the same size for every dictionary.
_PADDING = bytes(64)
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
_WHITESPACE_TRANSLATION = bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE))
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 20,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 2,
    "min_match": 4,
}


def train_dictionaries(
    labelled_docs: DataFrame,
    excerpts: int = 512,
    excerpt_length: int = 256,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Train a raw-content Zstandard dictionary for each value of the ``lang`` column.

    Training uses a bounded sample: the ``excerpts`` distinct texts with the lowest hash per language,
    each cut to ``excerpt_length`` characters at a hash-derived offset. Rows with a null ``lang`` or
    no letters are ignored, and duplicates count once. To bound the model size, more than
    ``max_languages`` languages raise ``ValueError``.
    """
    hashed_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"),
        "text",
        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"),
    )
    lang_counts = (
        hashed_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"the column lang has more than {max_languages} values")
    if not lang_counts:
        return {}

    # Pre-sample so that only a few times the target number of texts are shuffled, however large a language is.
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, 3 * excerpts / count)
        )
    )
    start = (
        F.col("draw") % F.greatest(F.length("text") - excerpt_length + 1, F.lit(1)) + 1
    )
    sample = (
        hashed_docs.where(F.col("draw") / math.ldexp(1, 63) <= fractions[F.col("lang")])
        .select(
            "lang",
            "draw",
            F.substring("text", start.cast("int"), F.lit(excerpt_length)).alias(
                "excerpt"
            ),
        )
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt")),
        )
        .where(F.col("place") <= excerpts)
    )
    excerpts_by_lang = defaultdict(list)
    for lang, _, excerpt, _ in sorted(sample.collect()):
        excerpts_by_lang[lang].append(excerpt)
    return {
        lang: b" ".join(_normalise_texts(pa.array(texts)))
        for lang, texts in excerpts_by_lang.items()
    }


def with_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_score: float = 0.03,
    min_margin_bytes: int = 3,
) -> DataFrame:
    """Add ``best_language``, its ``margin_bytes`` and ``score``, and the predicted ``language``.

    The margin is the number of bytes the best dictionary saves over the runner-up: the second-best
    dictionary, or no dictionary if that compresses better. The score (0 to 1) is the margin divided by
    the runner-up's compressed size. ``language`` is the best language, or ``und`` if the margin or score
    is below its minimum. Ties go to the language name that sorts first.

    If a text is null or has no letters, or there are no dictionaries, both language columns are ``und``
    and the margin and score are 0. Reads only ``text``, without truncation or a shuffle.
    An empty corpus returns no rows, and existing columns with an output name are overwritten.
    """
    spark = docs.sparkSession
    languages = sorted(dictionaries)
    broadcast_dicts = spark.sparkContext.broadcast(
        tuple(dictionaries[lang] for lang in languages)
    )
    compare_udf = make_text_udf(
        spark,
        lambda texts: _compare_compressed_sizes(texts, broadcast_dicts.value),
        _RESULT_SCHEMA,
    )

    def build_columns(result: Column) -> dict[str, Column]:
        best_language = F.coalesce(
            F.get(F.lit(languages).cast("array<string>"), result["best"]),
            F.lit(UNDETERMINED),
        )
        score = result["margin"] / result["runner_up"]
        is_confident = (score >= min_score) & (result["margin"] >= min_margin_bytes)
        language = F.when(is_confident, best_language).otherwise(UNDETERMINED)
        return {
            "best_language": best_language,
            "margin_bytes": result["margin"],
            "score": score,
            "language": language,
        }

    return with_derived_columns(docs, compare_udf("text"), build_columns)


@lru_cache(maxsize=1)
def _build_compressors(contents: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per dictionary, followed by a baseline compressor with no dictionary."""
    parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMETERS)
    zstd_dicts = [
        zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        for content in contents
    ]
    for zstd_dict in zstd_dicts:
        zstd_dict.precompute_compress(compression_params=parameters)
    return [
        zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)
        for zstd_dict in [*zstd_dicts, None]
    ]


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Normalise case and whitespace and remove digits and punctuation, as none of these indicate the language."""
    return [
        b" " + text.translate(_WHITESPACE_TRANSLATION, _IGNORED_BYTES) + b" "
        for text in pc.utf8_lower(texts).cast("binary").to_pylist()
    ]


def _compare_compressed_sizes(
    texts: pa.Array, contents: tuple[bytes, ...]
) -> pa.StructArray:
    normalised = _normalise_texts(texts)
    chunks = [
        text[i : i + _CHUNK_BYTES] + _PADDING
        for text in normalised
        for i in range(0, len(text), _CHUNK_BYTES)
    ]
    offsets = lengths_to_offsets(
        np.array([math.ceil(len(text) / _CHUNK_BYTES) for text in normalised], np.int64)
    )
    *sizes_by_dict, baseline_sizes = (
        sum_by_offsets(
            np.fromiter(map(len, map(compressor.compress, chunks)), np.int64), offsets
        )
        for compressor in _build_compressors(contents)
    )
    sizes = np.array(sizes_by_dict or [baseline_sizes])
    best_sizes = sizes.min(axis=0)
    runner_up_sizes = np.minimum(
        np.sort([*sizes, baseline_sizes], axis=0)[1], baseline_sizes
    )
    is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(contents)
    fields = {
        "best": pa.array(sizes.argmin(axis=0), pa.int32(), mask=~is_classifiable),
        "margin": np.maximum(runner_up_sizes - best_sizes, 0) * is_classifiable,
        "runner_up": runner_up_sizes,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
