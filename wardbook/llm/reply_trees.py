"""Select the highest-scoring root-to-leaf branches of reply trees.

Paths are computed by pointer jumping: each self-join doubles the distance covered, so a branch of n
messages takes log n joins. These joins carry only ids and scores. Texts are joined to the selected
branches at the end, in one shuffle by tree. Only very large trees need two shuffles, first by message
and then by branch part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.corpus import SHUFFLE_CLEANUP_CONF
from wardbook.operators.joins import KeyBloomFilter
from wardbook.operators.sizing import find_hot_keys
from wardbook.operators.slots import first_n_per_group
from wardbook.operators.windows import total, with_running_measures
from wardbook.session import default_settings
from wardbook.sources.scratch import materialize, materialize_with_metrics

TURNS_PER_PART = 1024


def select_best_branches(
    messages: DataFrame, per_tree: int | None = 1, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the highest-scoring branches of each tree.

    The output has ``tree_id``, ``rank`` (from 1), ``leaf_id``, ``score``, ``n_parts``, ``part`` and ``turns``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Branches
    are ranked by mean message score; ties go to the longer branch, then to the smaller leaf id. The top
    ``per_tree`` are selected, or all if it is None. ``turns`` lists role and text from root to leaf. Each
    branch is one row unless it exceeds ``turns_per_part``, in which case it is split into parts numbered from 0.

    A message whose parent is null or missing is a root. Messages in or below a cycle have no root and are
    excluded. A null score is treated as 0, a null role or text as empty, and a null id as a regular id.
    Rows are deduplicated by tree and message id, keeping the greatest by parent, score, role and text.
    Other columns are ignored, and empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    parent = F.when(F.col("parent_id").isNotNull(), _node_key("parent_id")).alias(
        "above"
    )
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total")
    content = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    ).alias("said")
    nodes = messages.select(
        "tree_id",
        _node_key("message_id").alias("node"),
        F.struct(parent, score).alias("link"),
        content,
    )
    with default_settings(messages.sparkSession, SHUFFLE_CLEANUP_CONF):
        branch_nodes = _select_branch_messages(nodes, per_tree).selectExpr(
            "branch.*",
            "node",
            "length",
            f"(branch.n_turns - 1) div {turns_per_part} + 1 AS n_parts",
            f"(length - 1) div {turns_per_part} AS part",
        )
    hot_keys = find_hot_keys(nodes, ["tree_id"])
    if hot_keys is None:
        return _parts(_join_texts_by_tree(branch_nodes, nodes))
    small_tree_turns = _join_texts_by_tree(
        branch_nodes.where(~hot_keys.test()), nodes.where(~hot_keys.test())
    )
    large_tree_turns = _join_texts_by_message(
        branch_nodes.where(hot_keys.test()), nodes.where(hot_keys.test())
    )
    return _parts(small_tree_turns).union(_parts(large_tree_turns))


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert flat rows of ``conv_id``, integer ``turn``, ``role`` and ``text`` into linear reply chains.

    Every row, including duplicates, becomes a message whose parent is the previous turn. Null turns sort
    last, and ties are broken by role and text, with nulls treated as empty. Consecutive, unique turn
    numbers are reused as ids, so only conversations with gaps or ties are sorted, very large ones in ranges.
    """
    content_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    turns = conversations.select(
        F.col("conv_id").alias("tree_id"), F.col("turn").cast("long"), *content_columns
    )
    turn_count = F.count("*")
    turn_range = F.try_subtract(F.max("turn"), F.min("turn"))
    is_consecutive = (F.count_distinct("turn") == turn_count) & turn_range.eqNullSafe(
        turn_count - 1
    )
    trees_to_renumber = materialize(
        turns.groupBy("tree_id")
        .agg(is_consecutive.alias("is_regular"))
        .where("NOT is_regular")
    )
    if not trees_to_renumber.isEmpty():
        renumber_filter = KeyBloomFilter(trees_to_renumber, "tree_id")
        order = [F.asc_nulls_last(name) for name in ("turn", "role", "text")]
        row_number = {"place": total(F.lit(1))}
        renumbered = with_running_measures(
            renumber_filter(turns), ["tree_id"], order, row_number, include_current=True
        )
        turns = renumber_filter.dropped(turns).union(
            materialize(renumbered.select("tree_id", "place", "role", "text"))
        )
    id_exprs = "turn AS message_id", "try_subtract(turn, 1) AS parent_id"
    return turns.selectExpr("tree_id", *id_exprs, "role", "text", "0D AS score")


def _select_branch_messages(nodes: DataFrame, per_tree: int | None) -> DataFrame:
    """Return the materialized output of ``_expand_branches`` for the top branches of each tree."""
    edges = (
        nodes.groupBy("node")
        .agg(F.max("link").alias("link"))
        .select("node", "link.*", F.lit(1).alias("length"))
    )
    paths, jump_tables = _compute_root_paths(edges)
    if jump_tables:
        paths = paths.join(
            jump_tables[0].select(F.col("above").alias("node")).distinct(),
            "node",
            "left_anti",
        )
    leaves = paths.selectExpr(
        "node",
        "length",
        "node.tree_id",
        "node.id AS leaf_id",
        "total / length AS score",
    )
    return materialize(
        _expand_branches(materialize(_select_top_leaves(leaves, per_tree)), jump_tables)
    )


def _join_texts_by_tree(branch_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add message content (``said``), partitioning by tree so that grouping into parts needs no further shuffle."""
    combined = branch_nodes.unionByName(nodes, allowMissingColumns=True).repartition(
        "tree_id"
    )
    canonical_message = F.max(F.struct("link", "said")).over(
        Window.partitionBy("tree_id", "node")
    )
    return combined.withColumn("said", canonical_message["said"]).where(
        F.col("part").isNotNull()
    )


def _join_texts_by_message(branch_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add message content (``said``), joining on the node key to distribute a large tree across all tasks."""
    return branch_nodes.join(
        nodes.groupBy("node").agg(
            F.max(F.struct("link", "said"))["said"].alias("said")
        ),
        "node",
    )


def _parts(branch_nodes: DataFrame) -> DataFrame:
    turns = F.sort_array(F.collect_list(F.struct("length", "said")))["said"].alias(
        "turns"
    )
    return branch_nodes.groupBy(
        "tree_id", "rank", "leaf_id", "score", "n_parts", "part"
    ).agg(turns)


def _node_key(id_column: str) -> Column:
    return F.struct("tree_id", F.col(id_column).alias("id"))


def _compute_root_paths(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and ``total`` score of each root-to-node path, and a table of 2**k-th ancestors for each k.

    Each iteration is materialized so adaptive query execution can split the skewed join for a message with many replies.
    """
    resolved_paths = []
    jump_tables = []
    previous_unresolved_count = None
    while True:
        current_paths, metrics = materialize_with_metrics(edges, open=F.count("above"))
        resolved_paths.append(current_paths.where(F.col("above").isNull()))
        if metrics["open"] in (0, previous_unresolved_count):
            return reduce(DataFrame.union, resolved_paths), jump_tables
        previous_unresolved_count = metrics["open"]
        jump_tables.append(current_paths.where(F.col("above").isNotNull()))
        ancestor_paths = reduce(
            DataFrame.union, [*resolved_paths[:-1], current_paths]
        ).select(F.struct("*").alias("rest"))
        edges = (
            jump_tables[-1]
            .join(ancestor_paths, F.col("above") == F.col("rest.node"), "left")
            .select(
                "node",
                "rest.above",
                *(
                    (F.col(name) + F.coalesce(f"rest.{name}", F.lit(0))).alias(name)
                    for name in ("total", "length")
                ),
            )
        )


def _select_top_leaves(leaves: DataFrame, per_tree: int | None) -> DataFrame:
    """Return the top leaves of each tree with their ``rank``, without sorting a very large tree in a single task."""
    rank_order = [F.desc("score"), F.desc("length"), "leaf_id"]
    if per_tree is None:
        return with_running_measures(
            leaves,
            ["tree_id"],
            rank_order,
            {"rank": total(F.lit(1))},
            include_current=True,
        )
    return first_n_per_group(leaves, ["tree_id"], rank_order, per_tree).withColumn(
        "rank", F.col("slot").cast("long") + 1
    )


def _expand_branches(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return one row per ``node`` of each ``branch``, with its path ``length``. Each join halves the jump distance."""
    branch = F.struct(
        "tree_id", "rank", "leaf_id", "score", F.col("length").alias("n_turns")
    )
    branch_nodes = leaves.select(branch.alias("branch"), "node", "length")
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            F.col("above").alias("node"), (F.col("length") - 2**level).alias("length")
        )
        branch_nodes = (
            branch_nodes.join(jump_table.select("node", "above"), "node", "left")
            .select("branch", F.inline(F.array(F.struct("node", "length"), ancestor)))
            .where(F.col("length") > 0)
        )
    return branch_nodes
