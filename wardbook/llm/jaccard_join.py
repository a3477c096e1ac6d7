"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Prune texts with too many corpus-unique shingles to reach the threshold. This eliminates most of a corpus.
2. Deduplicate the remaining texts, so exact duplicates become a single graph node.
3. Bucket nodes into cells by prefix filtering. Two similar sets share one of their rarest shingles, and each
   shingle maps to the cell of the lowest node id containing it, so every edge falls within some cell.
4. Split cells into tiles of bounded size, and find each tile's edges by T-occurrence search in one task.
   Nodes that share several cells are compared only in the cell with the lowest id.
5. For cells that span several tiles, compare the nodes outside the largest component against all other
   nodes in the cell. This connects a very large near-duplicate group without an all-pairs comparison.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wardbook.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    row_key,
    text_or_empty,
    with_findings,
    with_sparse_findings,
)
from wardbook.llm.divide_skip import Exclusions, find_all_edges, find_spanning_edges
from wardbook.llm.shingles import shingle_sets
from wardbook.llm.workers import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    make_text_udf,
)
from wardbook.operators.components import connected_components
from wardbook.operators.joins import KeyBloomFilter
from wardbook.operators.sizing import get_shuffle_partitions
from wardbook.operators.windows import min_measure, total, with_group_measures
from wardbook.session import default_settings
from wardbook.sources.scratch import briefly_stored, materialize

BLOCK_SHINGLES = 200_000

# Search cost grows with the number of nodes in a tile, so step 4 also splits cells with many short texts.
_BLOCK_NODES = 128

# Step 1 samples shingles at this multiple of the largest fraction of unique shingles a matching text can have.
_SCREENING_FACTOR = 1.5


def with_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest document id in the row's connected component.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``. There are no
    false negatives, and ``block_shingles`` only controls the amount of data per task.

    A text that is null or has no words has no shingles and matches nothing, not even its exact duplicates.
    Rows that share an id are grouped by their own texts, and repeated rows are exact duplicates. A row with
    a null id can connect other rows but never supplies the component id. Texts are never truncated. Existing
    columns with an output name are overwritten, and an empty corpus yields no rows.
    """
    with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        groups = _find_duplicate_groups(docs, shingle_words, percent, block_shingles)
    return with_findings(
        docs,
        groups,
        lambda findings: {
            name: findings[name] for name in ("n_shingles", "component_id")
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one row with the smallest id, unchanged, from each group found by ``with_duplicate_groups``."""
    with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        groups = _find_duplicate_groups(docs, shingle_words, percent, block_shingles)
    is_repeated = F.col("is_first") & (F.col("n_rows") > 1)
    unique_docs = with_sparse_findings(
        docs, groups.where(~F.col("is_first") | is_repeated), lambda _: {}, "left_anti"
    )
    if (repeated_keys := groups.where(is_repeated)).isEmpty():
        return unique_docs
    repeated_docs = with_findings(
        KeyBloomFilter(repeated_keys, "doc_id")(docs),
        repeated_keys,
        lambda _: {},
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def with_neighbor_counts(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_links``, the number of other rows each row directly matches. Edge cases follow ``with_duplicate_groups``.

    Exact duplicates are counted without comparison, and tasks emit counts rather than pairs. Every edge between
    distinct texts must still be found, so a near-duplicate group takes quadratic time, spread over bounded tiles.
    """
    with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        screened_df = _screen_candidates(docs, shingle_words, percent)
        nodes = _build_nodes(screened_df)
        neighbor_counts = _count_neighbors(
            _build_shingle_sets(docs, nodes, shingle_words),
            nodes,
            percent,
            block_shingles,
        )
        n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
        counts_by_digest = materialize(
            nodes.join(neighbor_counts, "node", "left").select(
                "digest", n_links.alias("n_links")
            )
        )
        counts = materialize(
            screened_df.join(counts_by_digest, "digest")
            .select("doc_id", "text_hash", "n_links")
            .distinct()
        )
    return with_findings(
        docs,
        counts,
        lambda findings: {"n_links": F.coalesce(findings["n_links"], F.lit(0))},
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, percent: int, block_shingles: int
) -> DataFrame:
    """Return ``n_rows``, ``n_shingles``, ``component_id`` and ``is_first`` (first in its group) per row key."""
    screened_df = _screen_candidates(docs, shingle_words, percent)
    nodes = _build_nodes(screened_df)
    sort_key = _row_sort_key()
    roots = _find_connected_components(
        _build_shingle_sets(docs, nodes, shingle_words), percent, block_shingles
    )
    labeled_nodes = materialize(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    representatives = materialize(
        labeled_nodes.groupBy("root").agg(F.min("first").alias("first"))
    )
    representative_key = F.coalesce("first", sort_key)
    return materialize(
        screened_df.join(
            labeled_nodes.drop("first").join(representatives, "root"), "digest", "left"
        )
        .withColumns(
            {
                "component_id": representative_key["doc_id"],
                "is_first": representative_key == sort_key,
            }
        )
        .groupBy("doc_id", "text_hash", "n_shingles", "component_id", "is_first")
        .agg(F.count("*").alias("n_rows"))
    )


def _screen_candidates(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return each row's key, generated id, text digest, shingle count and ``may_link`` candidate flag.

    Document frequencies are computed over the whole corpus for the shingles in one hash range. Those that
    occur in only one row give a lower bound on its unique shingles, which is enough to prune it safely.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle must have a word"
        )
    sample_fraction = min(_SCREENING_FACTOR * (100 - percent) / 100, 1)
    compute_sketch = partial(
        _compute_size_and_min_hashes,
        length=shingle_words,
        limit=math.ceil(sample_fraction * (2**64 - 2**12)) - 2**63,
    )
    sketch_udf = make_text_udf(
        docs.sparkSession, compute_sketch, "n_shingles long, lowest array<long>"
    )
    sketches = docs.select(*row_key(), _text_digest(), sketch_udf("text").alias("set"))
    sketches_with_ids = sketches.select(
        "doc_id",
        "text_hash",
        "digest",
        "set.*",
        F.monotonically_increasing_id().alias("row"),
    )
    size = F.col("n_shingles")
    is_candidate = (size > 0) & (
        100 * (size - F.coalesce("n_own", F.lit(0))) >= percent * size
    )
    with briefly_stored(sketches_with_ids) as stored_df:
        unique_counts = (
            stored_df.select("row", F.explode("lowest").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("row").alias("row"))
            .where(F.col("holders") == 1)
            .groupBy("row")
            .agg(F.count("*").alias("n_own"))
        )
        return materialize(
            stored_df.drop("lowest")
            .join(unique_counts, "row", "left")
            .withColumn("may_link", is_candidate)
        )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _row_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "text_hash")


def _build_nodes(screened_df: DataFrame) -> DataFrame:
    """Deduplicate candidates to one ``node`` per text, with its ``first`` row and its row count in ``copies``."""
    aggregations = (
        F.min("row").alias("node"),
        F.min(_row_sort_key()).alias("first"),
        F.count("*").alias("copies"),
    )
    return materialize(
        screened_df.where("may_link").groupBy("digest").agg(*aggregations)
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the full set of ``shingles`` for each ``node``."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return _to_list_array(shingle_sets(texts, shingle_words))

    # The deduplication key is also the join key, so the texts are shuffled only once.
    candidate_docs = KeyBloomFilter(nodes.select("first.doc_id"), "doc_id")(
        docs.select("doc_id", "text")
    )
    texts = (
        candidate_docs.select(_text_digest(), "text")
        .dropDuplicates(["digest"])
        .join(nodes.select("digest", "node"), "digest")
    )
    shingles_udf = make_text_udf(docs.sparkSession, compute_shingles, "array<long>")
    return materialize(texts.select("node", shingles_udf("text").alias("shingles")))


def _find_connected_components(
    sets_df: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return the component ``root`` of each non-root ``node``."""
    members = materialize(_assign_cell_members(sets_df, percent, block_shingles))
    edges = _find_group_edges(
        _build_tiles_within_blocks(members), _with_cell_lists(sets_df, members), percent
    )
    roots = connected_components(edges, "node", "root")
    multi_block_members = members.where(F.col("blocks") > 1)
    if multi_block_members.isEmpty():
        return roots
    labeled_members = materialize(
        multi_block_members.join(roots, "node", "left").withColumn(
            "group", F.coalesce("root", "node")
        )
    )
    tiles = materialize(_build_tiles_across_blocks(labeled_members, block_shingles))
    cross_block_edges = materialize(
        _find_group_edges(
            tiles, _with_cell_lists(sets_df, members, among=tiles), percent
        )
    )
    return (
        roots
        if cross_block_edges.isEmpty()
        else connected_components(roots.unionByName(cross_block_edges), "node", "root")
    )


def _assign_cell_members(
    sets_df: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return the nodes of each ``cell`` with their ``size``, ``indexed`` flag and the cell's number of ``blocks``.

    Uses prefix filtering: with shingles sorted from rare to common, the entire overlap of two matching sets lies
    at or after their first shared shingle. The overlap must cover ``percent`` of the larger set. The smaller set,
    which is the one indexed, needs a higher fraction, so texts that only share boilerplate are never compared.
    """
    postings = sets_df.select(
        "node", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    postings = postings.select("node", "size", F.explode("shingles").alias("shingle"))
    postings_with_counts = with_group_measures(
        postings, ["shingle"], {"holders": total(F.lit(1)), "cell": min_measure("node")}
    )
    suffix_window = "OVER (PARTITION BY node ORDER BY holders DESC, cell DESC ROWS UNBOUNDED PRECEDING)"
    members = materialize(
        postings_with_counts.where(F.col("holders") > 1)
        .groupBy("node", "size", "holders", "cell")
        .agg(F.count("*").alias("shingles"))
        .withColumn("rest", F.expr(f"sum(shingles) {suffix_window}"))
        .where(100 * F.col("rest") >= percent * F.col("size"))
        .groupBy("cell", "node", "size")
        .agg(
            F.bool_or(
                (100 + percent) * F.col("rest") >= 2 * percent * F.col("size")
            ).alias("indexed")
        )
    )
    cells = members.groupBy("cell").agg(
        ((F.count("*") > 1) & F.bool_or("indexed")).alias("may_link"),
        F.greatest(
            _num_blocks(F.lit(True), block_shingles),
            F.ceil(F.count("*") / _BLOCK_NODES),
        ).alias("blocks"),
    )
    return members.join(materialize(cells.where("may_link").drop("may_link")), "cell")


def _num_blocks(condition: Column, block_shingles: int) -> Column:
    """Return the number of blocks needed for the members that satisfy ``condition``, or 0 if there are none."""
    return F.least(
        F.ceil(F.sum(F.when(condition, F.col("size"))) / block_shingles),
        F.count_if(condition),
    )


def _block_id(n_blocks_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("cell", "node", F.lit(seed)), n_blocks_col)


def _build_tiles_within_blocks(members: DataFrame) -> DataFrame:
    # Hash each node into two blocks so that the blocks of a duplicate group overlap and become connected.
    tile = F.explode(
        F.array_distinct(F.array(_block_id("blocks", 1), _block_id("blocks", 2)))
    ).alias("tile")
    return members.select(
        "cell",
        tile,
        "node",
        F.col("node").alias("group"),
        F.lit(True).alias("asks"),
        "indexed",
    )


def _build_tiles_across_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles covering all pairs in a cell, except those within its largest group.

    On side 0, nodes outside that group query all nodes. On side 1, nodes inside it query those outside.
    """
    group_sizes = members.groupBy("cell", "group").count()
    largest_groups = materialize(
        group_sizes.groupBy("cell").agg(
            F.max(F.struct("count", "group"))["group"].alias("largest")
        )
    )
    is_outside = F.col("group") != F.col("largest")
    side = F.col("side")
    roles = (
        members.join(largest_groups, "cell")
        .withColumn("side", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "asks": is_outside == (side == 0),
                "indexed": F.col("indexed") & (is_outside | (side == 0)),
            }
        )
    )
    return _build_grid_tiles(roles, block_shingles)


def _build_grid_tiles(roles: DataFrame, block_shingles: int) -> DataFrame:
    """Tile each ``side`` of a cell so every query node (``asks``) is paired with every ``indexed`` node exactly once."""
    grids = roles.groupBy("cell", "side").agg(
        _num_blocks(F.col("asks"), block_shingles).alias("rows"),
        _num_blocks(F.col("indexed"), block_shingles).alias("columns"),
    )
    grid_members = roles.join(
        materialize(grids.where((F.col("rows") > 0) & (F.col("columns") > 0))),
        ["cell", "side"],
    )

    def assign_tiles(is_query: bool, row: Column, column: Column) -> DataFrame:
        replicated_df = (
            grid_members.where("asks" if is_query else "indexed")
            .withColumn("row", row)
            .withColumn("column", column)
        )
        tile = (F.col("row") * F.col("columns") + F.col("column")) * 2 + F.col("side")
        role_cols = F.lit(is_query).alias("asks"), F.lit(not is_query).alias("indexed")
        return replicated_df.select(
            "cell", tile.alias("tile"), "node", "group", *role_cols
        )

    def explode_block_ids(n_blocks_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n_blocks_col) - 1))

    return assign_tiles(True, _block_id("rows"), explode_block_ids("columns")).union(
        assign_tiles(False, explode_block_ids("rows"), _block_id("columns"))
    )


def _find_group_edges(tiles: DataFrame, sets_df: DataFrame, percent: int) -> DataFrame:
    """Find spanning edges between the groups in each tile. A tile emits fewer edges than it has nodes."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        order, sorted_sets = _sort_sets_by_size(tile)
        groups, is_query, is_indexed = (
            tile[name].to_numpy()[order] for name in ("group", "asks", "indexed")
        )
        edges = find_spanning_edges(
            sorted_sets,
            groups,
            is_query,
            is_indexed,
            percent,
            _build_lower_cell_exclusions(tile, order),
        )
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        return pa.table(
            {"node": groups[endpoints[:, 0]], "root": groups[endpoints[:, 1]]}
        )

    return _group_by_tile(tiles.join(sets_df, "node")).applyInArrow(
        find_tile_edges, "node long, root long"
    )


def _count_neighbors(
    sets_df: DataFrame, nodes: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Count the rows that each ``node`` matches, excluding its exact duplicates."""

    def count_tile_neighbors(tile: pa.Table) -> pa.Table:
        order, sorted_sets = _sort_sets_by_size(tile)
        node_ids, row_counts, is_query, is_indexed = (
            tile[name].to_numpy()[order]
            for name in ("node", "copies", "asks", "indexed")
        )
        neighbor_counts = np.zeros(len(order), np.int64)
        for query_idx, match_idx in find_all_edges(
            sorted_sets,
            is_query,
            is_indexed,
            percent,
            _build_lower_cell_exclusions(tile, order),
        ):
            if node_ids[query_idx] != node_ids[match_idx]:
                neighbor_counts[query_idx] += row_counts[match_idx]
                neighbor_counts[match_idx] += row_counts[query_idx]
        return pa.table({"node": node_ids, "partners": neighbor_counts})

    members = materialize(_assign_cell_members(sets_df, percent, block_shingles))
    roles = members.withColumns(
        {"side": F.lit(0), "asks": F.lit(True), "group": F.col("node")}
    )
    enriched_sets = _with_cell_lists(sets_df, members).join(
        nodes.select("node", "copies"), "node"
    )
    tiles = _group_by_tile(
        _build_grid_tiles(roles, block_shingles).join(enriched_sets, "node")
    )
    partial_counts = tiles.applyInArrow(
        count_tile_neighbors, "node long, partners long"
    )
    return partial_counts.groupBy("node").agg(F.sum("partners").alias("partners"))


def _with_cell_lists(
    sets_df: DataFrame, members: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return the sets that belong to a cell, adding all their ``cells`` and the ones they are ``indexed_in``.

    Before the shuffle, a Bloom filter drops most sets that belong to no cell or are not in ``among``, if given.
    """
    cell_lists = F.collect_list("cell").alias("cells"), F.expr(
        "collect_list(cell) FILTER (WHERE indexed) AS indexed_in"
    )
    bloom_filter = KeyBloomFilter(members if among is None else among, "node")
    return bloom_filter(sets_df).join(members.groupBy("node").agg(*cell_lists), "node")


def _group_by_tile(tiles: DataFrame) -> GroupedData:
    # Pin the partition count: AQE coalesces partitions by size in bytes, but even small tiles can be CPU-intensive.
    return tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "cell", "tile"
    ).groupBy("cell", "tile")


def _build_lower_cell_exclusions(tile: pa.Table, order: np.ndarray) -> Exclusions:
    """Build a function mapping a node's position in ``order`` to a mask of the nodes it is compared with in a lower cell."""
    query_cells, indexed_cells = (
        tile[name].combine_chunks().take(order) for name in ("cells", "indexed_in")
    )
    cells = indexed_cells.values.to_numpy()
    node_indices = offsets_to_parent_indices(indexed_cells.offsets.to_numpy())
    is_lower = cells < tile["cell"][0].as_py()
    (lower_cells, cell_indices), node_indices = (
        np.unique(cells[is_lower], return_inverse=True),
        node_indices[is_lower],
    )
    bitmaps = np.zeros((len(lower_cells), -(-len(order) // 8)), np.uint8)
    np.bitwise_or.at(
        bitmaps,
        (cell_indices, node_indices // 8),
        (128 >> node_indices % 8).astype(np.uint8),
    )

    def get_exclusion_mask(query_idx: int) -> np.ndarray:
        _, shared_indices, _ = np.intersect1d(
            lower_cells,
            query_cells[query_idx].values,
            assume_unique=True,
            return_indices=True,
        )
        return np.unpackbits(
            np.bitwise_or.reduce(bitmaps[shared_indices]), count=len(order)
        ).view(bool)

    return get_exclusion_mask if len(lower_cells) else None


def _sort_sets_by_size(tile: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the indices that sort a tile's rows by set size and node id, and the shingle sets in that order."""
    shingle_lists = tile["shingles"].combine_chunks()
    shingles = shingle_lists.values.to_numpy()
    offsets = shingle_lists.offsets.to_numpy()
    order = np.lexsort((tile["node"].to_numpy(), np.diff(offsets)))
    return order, [shingles[offsets[i] : offsets[i + 1]] for i in order]


def _compute_size_and_min_hashes(
    texts: pa.Array, length: int, limit: int
) -> pa.StructArray:
    sets = shingle_sets(texts, length)
    min_hashes = _to_list_array(
        [hashes[: hashes.searchsorted(limit)] for hashes in sets]
    )
    return pa.StructArray.from_arrays(
        [pa.array(map(len, sets), pa.int64()), min_hashes], ["n_shingles", "lowest"]
    )


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate([np.empty(0, np.int64), *sets]),
        lengths_to_offsets(np.fromiter(map(len, sets), np.int64)),
    )
