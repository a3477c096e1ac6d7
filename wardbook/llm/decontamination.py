"""Detect and remove evaluation benchmark passages in training text.

The 64-bit hashes of the benchmark n-grams are broadcast as a set, and every sliding window of the corpus
is checked against it in a single scan. Only the few matching candidates are materialized, and each is
verified by a join on the n-gram text to rule out false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import bind, drop_positions
from wardbook.llm.corpus import (
    ascii_lower,
    row_key,
    text_or_empty,
    with_findings,
    with_sparse_findings,
)
from wardbook.operators.joins import KeyBloomFilter, join_dimension
from wardbook.operators.sizing import create_small_dataframe
from wardbook.sources.scratch import materialize, materialize_with_metrics

# Any non-alphanumeric ASCII character is a word delimiter.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
_GAP = r"[\p{ASCII}&&\P{Alnum}]*"

BROADCAST_THRESHOLD_BYTES = 64 << 20

# Broadcast size of one hash or one Bloom filter word.
_ENTRY_BYTES = 32
_WINDOWS_PER_ROW = 256


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based word positions) and ``items`` (matched ids as sorted strings).

    ``benchmark`` has columns ``item_id`` and ``text``. Each item is split into n-grams of ``window`` words;
    a shorter item is a single n-gram, and an item without words has none. Matching ignores ASCII case, and
    a word is a hit if it is part of any matching n-gram. If the hashes exceed ``broadcast_bytes``, a Bloom
    filter of that size is used instead, which produces more candidates but the same hits.

    Null text has no words. Items with a null id produce hits but are omitted from ``items``, and duplicate
    items count once. Each row is checked on its own full text, regardless of id or length. Existing columns
    with an output name are overwritten. An empty benchmark yields no hits, and an empty corpus no rows.
    """

    def build_output_columns(findings: Column) -> dict[str, Column]:
        array_cols = {
            name: F.coalesce(findings[name], F.array())
            for name in ("hit_words", "items")
        }
        return {"n_words": findings["n_words"].cast("long"), **array_cols}

    word_counts, hits = _probe_corpus(docs, benchmark, window, broadcast_bytes)
    return with_findings(
        docs,
        _aggregate_hits_by_text(
            word_counts.unionByName(hits, allowMissingColumns=True)
        ),
        build_output_columns,
    )


def drop_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the rows in which ``with_contamination`` finds no hits, unchanged."""
    return with_sparse_findings(
        docs,
        _find_contaminated_texts(docs, benchmark, window, broadcast_bytes),
        lambda _: {},
        "left_anti",
    )


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Remove each word flagged by ``with_contamination`` from ``text``, along with its trailing delimiters.

    All rows are returned. New n-grams formed by the words on either side of a removed span are not rechecked.
    """

    def build_output_columns(findings: Column) -> dict[str, Column]:
        prefix = F.regexp_extract("text", f"^{_GAP}", 0)
        words = F.regexp_extract_all("text", F.lit(_WORD + _GAP), 0)
        cleaned_text = F.concat(
            prefix, F.array_join(drop_positions(words, findings["hit_words"]), "")
        )
        return {
            "text": F.when(findings.isNull(), F.col("text")).otherwise(cleaned_text)
        }

    return with_sparse_findings(
        docs,
        _find_contaminated_texts(docs, benchmark, window, broadcast_bytes),
        build_output_columns,
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return one row per contaminated text."""
    _, hits = _probe_corpus(docs, benchmark, window, broadcast_bytes)
    return materialize(_aggregate_hits_by_text(hits))


def _probe_corpus(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Scan the corpus once and return ``n_words`` per row, and ``hit_words`` and ``items`` per hit."""
    ngrams, metrics = materialize_with_metrics(
        _build_benchmark_ngrams(benchmark, window),
        count=F.count("*"),
        lengths=F.collect_set("length"),
    )

    # Each text also emits a zero-length sentinel window, which always passes the filter and carries the word count.
    sentinel_df = create_small_dataframe(
        docs.sparkSession, [([],)], "words array<string>"
    ).select(_ngram_hash())
    hashes = ngrams.select("hash").union(sentinel_df)
    max_entries = max(broadcast_bytes // _ENTRY_BYTES, 1)
    windows = _explode_windows(
        docs.select(*row_key(), _words().alias("words")),
        [0, *sorted(metrics["lengths"])],
    )
    if metrics["count"] < max_entries:
        filtered_windows = windows.join(F.broadcast(hashes), "hash", "left_semi")
    else:
        filtered_windows = KeyBloomFilter(hashes, "hash", max_entries)(windows)
    ngram = F.array_join(_window_words(), " ").alias("ngram")
    candidates = materialize(
        filtered_windows.select(
            "doc_id", "text_hash", "n_words", "start", "length", ngram
        )
    )

    has_words = F.col("length") > 0
    last_position = F.col("start") + F.col("length") - 1
    hits = join_dimension(
        candidates.where(has_words),
        ngrams.select("ngram", "items"),
        "ngram",
        "inner",
        spread_by="doc_id",
    )
    return candidates.where(~has_words), hits.withColumn(
        "hit_words", F.sequence("start", last_position)
    )


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD), 0)


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), _words().alias("words"))
    short_items = items.where(F.size("words").between(1, window - 1))
    return (
        _explode_windows(items, [window])
        .select("item_id", _window_words().alias("words"))
        .unionByName(short_items)
        .groupBy(
            F.array_join("words", " ").alias("ngram"),
            _ngram_hash().alias("hash"),
            F.size("words").alias("length"),
        )
        .agg(F.collect_set("item_id").alias("items"))
    )


def _ngram_hash() -> Column:
    return F.xxhash64(_word_hashes("words"))


def _word_hashes(words_col: str) -> Column:
    return F.transform(words_col, lambda word: F.xxhash64(word))


def _window_words() -> Column:
    return F.slice("stretch", F.col("at") + 1, F.col("length"))


def _explode_windows(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into sliding windows of the given lengths, each with its ``start``, ``length`` and ``hash``.

    Every row includes the ``n_words`` of its text. A length of 0 yields exactly one window per text.
    """

    def split_into_overlapping_chunks(words: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            chunk_words = F.slice(
                words, offset + 1, _WINDOWS_PER_ROW + max(lengths) - 1
            )
            return F.struct(
                F.size(words).alias("n_words"),
                offset.alias("offset"),
                chunk_words.alias("stretch"),
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(words), F.lit(_WINDOWS_PER_ROW)), build_chunk
        )

    # Chunking bounds the size of the array each window is sliced from, regardless of text length.
    key_cols = df.drop("words").columns
    length = F.col("length")
    n_windows = F.least(F.size("stretch") - length + 1, F.lit(_WINDOWS_PER_ROW))
    n_windows = F.when(length == 0, (F.col("offset") == 0).cast("int")).otherwise(
        n_windows
    )
    return (
        df.select(
            *key_cols, F.inline(bind(F.col("words"), split_into_overlapping_chunks))
        )
        .withColumn("word_hashes", _word_hashes("stretch"))
        .withColumn("length", F.explode(F.lit(list(lengths))))
        .withColumn(
            "at", F.explode(F.when(n_windows > 0, F.sequence(F.lit(0), n_windows - 1)))
        )
        .withColumn("start", F.col("offset") + F.col("at"))
        .withColumn("hash", F.xxhash64(F.slice("word_hashes", F.col("at") + 1, length)))
    )


def _aggregate_hits_by_text(hits: DataFrame) -> DataFrame:
    merged_arrays = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
        for name in ("hit_words", "items")
    )
    return hits.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), *merged_arrays
    )
