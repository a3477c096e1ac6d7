"""Batch top-k document retrieval using an exact, integer variant of BM25.

The corpus is tokenised once into a materialised table of candidate query terms. Queries are processed in
blocks of bounded size. For each block, the term sets shared by its queries are mined into a graph, which is
broadcast. Tasks then sum each shared set once per document, combine the partial scores along the graph,
and keep only their local top k. Postings are never shuffled, so very common terms cause no skew.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardbook.llm.shared_sums import SharingGraph, mine_sharing_graph
from wardbook.llm.workers import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
    make_text_udf,
    to_utf8_buffers,
)
from wardbook.operators.joins import join_dimension
from wardbook.operators.sizing import create_small_dataframe
from wardbook.operators.slots import first_n_per_group
from wardbook.sources.scratch import materialize, materialize_with_metrics

BLOCK_TERMS = 100_000

# A block is at most a few megabytes, so this many are broadcast together and share one scan of the term counts.
BLOCKS_PER_SCAN = 32

# Size of the single-hash Bloom filter of query terms. False positives grow with the term count but are harmless.
_FILTER_BITS = 1 << 24
_SPARK_HASH_SEED = 42
_MAX_ACCUMULATORS_PER_BATCH = 1 << 22

# Every non-alphanumeric ASCII character is a term delimiter, and A-Z are lowercased.
_TERM_CHARACTERS = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_TERM_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte in _TERM_CHARACTERS else ord(" ") for byte in range(256)
    ).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries prepared for scoring: their ids, terms, term weights and sharing graph."""

    items: pa.Array
    terms: pa.Array
    weights: np.ndarray
    graph: SharingGraph


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return each item's ``top`` documents scoring above 0, as ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    ``items`` holds the queries, as ``item_id`` and ``text``. Let N be the number of documents with terms, L their
    total length in terms, n a document's length, df the document frequency and tf the term frequency. Then,
    with every division rounded down:

        weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
        m      = 100 - b_percent + b_percent * n * N / L
        score  = the sum, over the item's terms with repeats, of weight * (10**9 * tf / (1000 * tf + k1_tenths * m))

    Ties are broken by ascending ``doc_id``, nulls last. Texts are never truncated, and a null text has no terms.
    ``docs`` is not deduplicated. Rows of ``items`` with the same id, including null, form one query with the
    terms of their distinct texts. Other columns are ignored, and the result is empty if either input is.
    ``block_terms`` only controls how many query terms share one graph.
    """
    if min(top, k1_tenths, block_terms) < 1 or not 0 <= b_percent <= 100:
        raise ValueError(
            "top, k1_tenths and block_terms must be positive, and b_percent from 0 to 100"
        )
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    tokenise_udf = make_text_udf(
        spark, lambda texts: to_list_array(*split_terms(texts)), "array<string>"
    )
    query_terms = materialize(
        items.select("item_id", "text")
        .distinct()
        .select("item_id", tokenise_udf("text").alias("terms"))
    )
    query_terms = query_terms.select("item_id", F.explode("terms").alias("term"))
    index, metrics = materialize_with_metrics(
        _count_terms(docs, query_terms), n=F.count("*"), length=F.sum("n_terms")
    )
    relative_length = f"CAST(n_terms AS decimal(38)) * {b_percent} * {metrics['n']} div {metrics['length'] or 1}"
    damped_index = index.withColumn(
        "damping", k1_tenths * (100 - b_percent + F.expr(relative_length))
    )

    schema = f"item_id {id_type}, doc_id long, score long"
    candidates = [create_small_dataframe(spark, [], schema)]
    for blocks in _blocks_by_scan(
        _weight_query_terms(query_terms, index, metrics["n"]), block_terms
    ):
        broadcast_blocks = spark.sparkContext.broadcast(blocks)
        candidates.append(
            materialize(
                damped_index.mapInArrow(
                    partial(_search, shared=broadcast_blocks, top=top), schema
                )
            )
        )
        broadcast_blocks.unpersist()
    top_docs = first_n_per_group(
        reduce(DataFrame.union, candidates),
        ["item_id"],
        [F.desc("score"), F.asc_nulls_last("doc_id")],
        top,
    )
    return top_docs.select(
        "item_id", (F.col("slot") + 1).alias("rank"), "doc_id", "score"
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise non-null texts, returning a flat array of terms and each text's offsets into it."""
    data, offsets = to_utf8_buffers(texts)
    buffers = map(
        pa.py_buffer, (offsets.astype(np.int32), _TERM_NORMALIZATION_TABLE[data])
    )
    return split_words(pa.StringArray.from_buffers(len(texts), *buffers))


def _count_terms(docs: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return ``n_terms``, the candidate query ``terms`` and their ``counts`` for each document that has terms."""
    bit_index = F.pmod(F.xxhash64("term"), F.lit(_FILTER_BITS))
    filter_words = query_terms.groupBy(F.shiftright(bit_index, 6)).agg(
        F.bit_or(F.call_function("shiftleft", F.expr("1L"), bit_index % 64))
    )
    word_indices, bitmasks = (
        column.to_numpy() for column in filter_words.toArrow().columns
    )
    bloom_filter = np.zeros(_FILTER_BITS // 64, np.uint64)
    bloom_filter[word_indices] = bitmasks.view(np.uint64)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def count_batch_terms(texts: pa.Array) -> pa.StructArray:
        terms, offsets = split_terms(texts)
        encoded = terms.dictionary_encode()
        vocabulary = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
        hashes = (
            xxh64_intdigest(term, _SPARK_HASH_SEED)
            for term in vocabulary.cast(pa.binary()).to_numpy(False)
        )
        word_index, bit_offset = np.divmod(
            np.fromiter(hashes, np.uint64) % _FILTER_BITS, 64
        )
        is_candidate = (broadcast_filter.value[word_index] >> bit_offset & 1).astype(
            bool
        )[term_ids]
        stride = max(len(vocabulary), 1)
        doc_term_keys, counts = np.unique(
            offsets_to_parent_indices(offsets)[is_candidate] * stride
            + term_ids[is_candidate],
            return_counts=True,
        )
        list_offsets = lengths_to_offsets(
            np.bincount(doc_term_keys // stride, minlength=len(texts))
        )
        lists = to_list_array(
            vocabulary.take(doc_term_keys % stride), list_offsets
        ), to_list_array(counts.astype(np.int32), list_offsets)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), *lists], ["n_terms", "terms", "counts"]
        )

    count_udf = make_text_udf(
        docs.sparkSession,
        count_batch_terms,
        "n_terms long, terms array<string>, counts array<int>",
    )
    has_terms = F.col("text").rlike(r"[\p{Alnum}\P{ASCII}]")
    term_counts = docs.where(has_terms).select(
        F.col("doc_id").cast("long"), count_udf("text").alias("found")
    )
    return term_counts.select("doc_id", "found.*")


def _weight_query_terms(
    query_terms: DataFrame, index: DataFrame, n_documents: int
) -> DataFrame:
    """Return the query terms that can contribute to a score, with their IDF ``weight``."""
    weight = F.floor(
        1000 * F.log(F.lit(2 * n_documents + 2) / (2 * F.count("*") + 1))
    ).alias("weight")
    weights = index.select(F.explode("terms").alias("term")).groupBy("term").agg(weight)
    return join_dimension(
        query_terms,
        materialize(weights.where("weight > 0")),
        "term",
        "inner",
        spread_by="item_id",
    )


def _blocks_by_scan(
    weighted: DataFrame, block_terms: int
) -> Iterator[list[_QueryBlock]]:
    """Hash-partition queries into blocks, mine their graphs in parallel, and collect them one scan at a time."""
    weighted, metrics = materialize_with_metrics(weighted, terms=F.count("*"))
    n_blocks = max(math.ceil(metrics["terms"] / block_terms), 1)
    schema = (
        f"block long, items array<{weighted.schema['item_id'].dataType.simpleString()}>, terms array<string>, "
        "weights array<long>, nodes long, term_edges array<long>, node_edges array<long>"
    )
    assigned_terms = weighted.withColumn(
        "block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    )
    plans = materialize(
        assigned_terms.repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(_build_block_plan, schema)
    )
    for start in range(0, n_blocks, BLOCKS_PER_SCAN):
        if scan_plans := plans.where(
            F.col("block").between(start, start + BLOCKS_PER_SCAN - 1)
        ).toArrow():
            yield [_block_from_plan(plan) for plan in scan_plans.to_struct_array()]


def _block_from_plan(plan: pa.StructScalar) -> _QueryBlock:
    # Copy the slices, since broadcasting an Arrow slice would serialise its entire parent buffer.
    items, terms = (
        pa.concat_arrays([plan[name].values]) for name in ("items", "terms")
    )
    edges = (
        plan[name].values.to_numpy().reshape(-1, 2)
        for name in ("term_edges", "node_edges")
    )
    graph = SharingGraph(plan["nodes"].as_py(), len(items), *edges)
    return _QueryBlock(items, terms, plan["weights"].values.to_numpy(), graph)


def _build_block_plan(block: pa.Table) -> pa.Table:
    vocabulary = block.group_by("term").aggregate([("weight", "max")]).combine_chunks()
    encoded = block.append_column(
        "number", pc.index_in(block["term"], vocabulary["term"])
    )
    queries = encoded.group_by("item_id").aggregate([("number", "list")])
    graph = mine_sharing_graph(queries["number_list"].to_pylist())

    def to_single_row(values: pa.Array | np.ndarray) -> pa.Array:
        return to_list_array(values, np.array([0, len(values)]))

    return pa.table(
        {
            "block": block["block"][:1],
            "items": to_single_row(queries["item_id"].combine_chunks()),
            "terms": to_single_row(vocabulary["term"].combine_chunks()),
            "weights": to_single_row(vocabulary["weight_max"].combine_chunks()),
            "nodes": [graph.nodes],
            "term_edges": to_single_row(graph.term_edges.ravel()),
            "node_edges": to_single_row(graph.node_edges.ravel()),
        }
    )


def _search(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, top: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's ``top`` documents for each query in the broadcast blocks."""
    rankings = [_TopKRanking(block, top) for block in shared.value]
    for batch in batches:
        for ranking in rankings:
            ranking.add(batch)
    for ranking in rankings:
        yield from ranking.result().to_batches()


class _TopKRanking:
    """The running top-k documents for each query in a block, and the minimum score a candidate needs."""

    def __init__(self, block: _QueryBlock, top: int):
        self.block = block
        self.top = top
        self.needed = np.ones(len(block.items), np.int64)
        self.best = pa.table(
            {name: pa.array([], pa.int64()) for name in ("item", "doc_id", "score")}
        )

    def add(self, documents: pa.RecordBatch) -> None:
        chunk_size = max(_MAX_ACCUMULATORS_PER_BATCH // self.block.graph.nodes, 1)
        for chunk in (
            documents.slice(start, chunk_size)
            for start in range(0, len(documents), chunk_size)
        ):
            scores = _scores(chunk, self.block)
            if len(chunk) > self.top:
                self.needed = np.maximum(
                    self.needed, np.partition(scores, -self.top, axis=1)[:, -self.top]
                )
            item_indices, doc_indices = np.nonzero(scores >= self.needed[:, None])
            self._keep(
                pa.table(
                    {
                        "item": item_indices,
                        "doc_id": chunk["doc_id"].take(doc_indices),
                        "score": scores[item_indices, doc_indices],
                    }
                )
            )

    def result(self) -> pa.Table:
        return self.best.set_column(
            0, "item_id", self.block.items.take(self.best["item"])
        )

    def _keep(self, candidates: pa.Table) -> None:
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        ranked = pa.concat_tables([self.best, candidates]).sort_by(sort_keys)
        item_indices = ranked["item"].to_numpy()
        self.best = ranked.filter(
            np.arange(len(item_indices)) - np.searchsorted(item_indices, item_indices)
            < self.top
        )


def _scores(documents: pa.RecordBatch, block: _QueryBlock) -> np.ndarray:
    term_ids = (
        pc.index_in(documents["terms"].flatten(), block.terms).fill_null(-1).to_numpy()
    )
    term_order = np.argsort(term_ids)[np.count_nonzero(term_ids < 0) :]
    doc_indices = offsets_to_parent_indices(
        lengths_to_offsets(documents["terms"].value_lengths().to_numpy())
    )[term_order]
    sorted_term_ids = term_ids[term_order]
    counts = documents["counts"].flatten().to_numpy()[term_order].astype(np.int64)
    term_scores = block.weights[sorted_term_ids] * (
        10**9 * counts // (1000 * counts + documents["damping"].to_numpy()[doc_indices])
    )
    offsets = lengths_to_offsets(
        np.bincount(sorted_term_ids, minlength=len(block.terms))
    )
    return block.graph.evaluate(len(documents), offsets, doc_indices, term_scores)
