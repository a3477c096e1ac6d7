"""Repair conversations with blank, duplicate, truncated or non-alternating turns.

Turns are repartitioned by conversation and sorted by turn, and a minimum-cost edit search streams over them,
carrying its state across Arrow batches. A normal-sized conversation is repaired in a single pass.
An oversized one is split into parts that are searched in parallel from every possible entry state.
Their backpointers are spilled to shared storage, the boundary states are resolved from one summary per part,
and each part then backtracks independently.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.corpus import WHITE_SPACE, text_or_empty
from wardbook.llm.turn_edits import (
    CLOSING_INSERTS,
    START,
    STATES,
    USER,
    EditCosts,
    EditPathSearch,
    find_best_final_state,
    find_boundary_states,
    trace_back,
)
from wardbook.llm.workers import BATCH_BYTES, prepare_workers
from wardbook.operators.joins import join_dimension
from wardbook.operators.numbering import with_row_numbers
from wardbook.operators.windows import min_measure, with_group_measures
from wardbook.sources.scratch import materialize

ROWS_PER_PART = 1024

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

_SORT_COLUMNS = ["turn", "role", "text"]
_PART_KEYS = ["conv_id", "part"]
_ROW_BYTES = 256


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Find the minimum-cost ``edits`` that make each conversation valid.

    A valid conversation is empty, or consists of user/assistant pairs after an optional system turn.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The output has
    one row per ``part`` of a conversation's ``n_parts``, each covering at most ``rows_per_part`` input rows.
    Each edit holds a one-letter ``edit`` code (Keep, Rerole, Delete or Insert), the input row's ``turn``,
    ``given_role``, ``fault`` and ``text``, the resulting ``role`` and the ``cost``. Inserted turns are empty.
    Cost ties are broken by the lexicographic order of the edit codes. Roles are matched by their initials
    s, u and a.

    A row's ``fault`` is the first that applies: ``blank`` (whitespace only), ``duplicate`` (same role and text
    as an earlier row), both of which must be deleted, and ``truncated`` (not ending in ``.``, ``!`` or ``?``).

    A null role or text is treated as empty. Rows are sorted by turn (nulls first), role and text, and rows with
    a null ID form one conversation. Texts are checked in full regardless of length. Empty input gives empty output.
    """
    if rows_per_part < 1:
        raise ValueError("a part needs at least one row")
    prepare_workers(turns.sparkSession)
    role = F.coalesce("role", F.lit("")).alias("role")
    rows = turns.select(
        "conv_id", F.col("turn").cast("long"), role, text_or_empty().alias("text")
    )
    oversized = materialize(
        rows.groupBy(_null_safe_conversation_key())
        .count()
        .where(F.col("count") > rows_per_part)
    )
    unsplit = rows.withColumns(
        {"part": F.lit(0), "n_parts": F.lit(1), "seen_before": F.lit(False)}
    )
    if oversized.isEmpty():
        return _with_edits(_searched(unsplit, costs), costs)

    keyed = unsplit.select("*", _null_safe_conversation_key())
    single_part = join_dimension(
        keyed, oversized, "conversation", "left_anti", spread_by="text"
    ).select(unsplit.columns)
    multi_part = _split_into_parts(
        join_dimension(keyed, oversized, "conversation", "inner", spread_by="text"),
        rows_per_part,
    )
    spilled = materialize(_searched(multi_part.select(unsplit.columns), costs))
    return _with_edits(_searched(single_part, costs), costs).union(
        _with_edits(_backtrack_best_path(spilled, costs), costs)
    )


def repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` into one row per repaired turn.

    The columns are ``conv_id``, ``turn`` (zero-based), ``role``, ``text`` and ``edit``.
    """
    retained = parts.select(
        *_PART_KEYS, "n_parts", filter_surviving_edits(F.col("edits")).alias("edits")
    )
    materialized = materialize(retained)
    part_window = Window.partitionBy("conv_id").orderBy("part")
    offset = (F.sum(F.size("edits")).over(part_window) - F.size("edits")).alias("first")
    multi_part = materialized.where(F.col("n_parts") > 1).select(
        "*", _null_safe_conversation_key()
    )
    with_offsets = multi_part.join(
        multi_part.select("conversation", "part", offset), ["conversation", "part"]
    )
    return (
        materialized.where(F.col("n_parts") == 1)
        .select("conv_id", F.lit(0).alias("first"), "edits")
        .union(with_offsets.select("conv_id", "first", "edits"))
        .select("conv_id", "first", F.posexplode("edits").alias("at", "kept"))
        .select(
            "conv_id",
            (F.col("first") + F.col("at")).alias("turn"),
            "kept.role",
            "kept.text",
            "kept.edit",
        )
    )


def repair_summary(parts: DataFrame) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` into fault counts and repair cost per conversation.

    ``gaps`` counts the turn numbers missing between the first and last turn, each fault column counts the rows
    with that fault, and ``illegal`` counts invalid role transitions between adjacent rows. ``audit`` concatenates
    all edit codes in order. Only a few metrics and the edit codes of each part are shuffled.
    """

    def count_matching(items: Column, predicate: Callable) -> Column:
        return F.size(F.filter(items, predicate))

    def is_illegal(prev_initial: Column, next_initial: Column) -> Column:
        return ~F.concat(prev_initial, F.lit(" "), next_initial).isin(
            "s u", "u a", "a u"
        )

    edits = F.col("edits")
    turns = F.col("turns")
    initials = F.col("initials")
    part_stats = parts.withColumns(
        {
            "turns": F.array_distinct(F.array_compact(edits["turn"])),
            "initials": F.transform(
                F.array_compact(edits["given_role"]),
                lambda role: F.substring(role, 1, 1),
            ),
        }
    ).select(
        *_PART_KEYS,
        F.array_min(turns).alias("first_turn"),
        F.array_max(turns).alias("last_turn"),
        F.size(turns).alias("n_turns"),
        initials[0].alias("first_initial"),
        F.element_at(initials, -1).alias("last_initial"),
        count_matching(
            initials, lambda initial, i: is_illegal(F.get(initials, i - 1), initial)
        ).alias("illegal"),
        *(
            count_matching(edits["fault"], F.lit(fault).eqNullSafe).alias(fault)
            for fault in FAULTS
        ),
        F.aggregate(edits["cost"], F.lit(0).cast("long"), Column.__add__).alias("cost"),
        F.array_join(edits["edit"], "").alias("audit"),
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    boundary_flags = {
        "shares_turn": F.lag("last_turn").over(part_window) == F.col("first_turn"),
        "starts_illegally": is_illegal(
            F.lag("last_initial").over(part_window), F.col("first_initial")
        ),
    }
    distinct_turns = F.sum("n_turns") - F.count_if("shares_turn")
    return (
        part_stats.withColumns(boundary_flags)
        .groupBy("conv_id")
        .agg(
            F.coalesce(
                F.max("last_turn") - F.min("first_turn") + 1 - distinct_turns, F.lit(0)
            ).alias("gaps"),
            *(F.sum(fault).alias(fault) for fault in FAULTS),
            (F.sum("illegal") + F.count_if("starts_illegally")).alias("illegal"),
            F.sum("cost").alias("cost"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"], ""
            ).alias("audit"),
        )
    )


def filter_surviving_edits(edits: Column) -> Column:
    """Filter deletions out of ``edits``, leaving one edit per turn of the repaired conversation."""
    return F.filter(edits, lambda edit: edit["edit"] != "D")


def _null_safe_conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to make a null-safe join key."""
    return F.struct("conv_id").alias("conversation")


def _split_into_parts(oversized: DataFrame, rows_per_part: int) -> DataFrame:
    """Assign each row a ``part``, and flag rows whose role and text appear in an earlier part."""
    # Range-partition by row rather than by conversation, with a tiebreaker so even identical rows don't cause skew.
    with_tiebreaker = materialize(
        oversized.withColumn("tie", F.monotonically_increasing_id())
    )
    numbered = with_row_numbers(
        with_tiebreaker, ["conv_id", *_SORT_COLUMNS, "tie"], "number"
    )
    offsets = materialize(
        numbered.groupBy("conversation").agg(F.min("number").alias("start"))
    )
    with_parts = join_dimension(
        numbered, offsets, "conversation", spread_by="number"
    ).withColumns(
        {
            "part": F.expr(f"(number - start) div {rows_per_part}"),
            "n_parts": F.expr(f"(count - 1) div {rows_per_part} + 1"),
            "content": F.sha2(F.concat(F.sha2("role", 256), "text"), 256),
        }
    )
    with_first_part = with_group_measures(
        with_parts, ["conv_id", "content"], {"first_part": min_measure("part")}
    )
    return with_first_part.withColumn(
        "seen_before", F.col("first_part") < F.col("part")
    )


def _searched(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Run the edit search and return one row per part, with its input rows collected into arrays.

    Single-part conversations get their final moves; other parts get their search frontiers and backpointers.
    """
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy(*_PART_KEYS, "role", "text").orderBy("turn")
        )
        > 1
    )
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("seen_before") | is_duplicate, DUPLICATE)
        .when(~last_char.isin(".", "!", "?"), TRUNCATED)
    )
    sorted_rows = (
        rows.repartition(*_PART_KEYS)
        .withColumn("fault", fault)
        .sortWithinPartitions(*_PART_KEYS, *_SORT_COLUMNS)
    )
    schema = (
        "conv_id string, part long, n_parts long, turns array<string>, roles array<string>, texts array<string>, "
        "faults array<string>, moves array<string>, states array<int>, exits array<array<array<long>>>, "
        "backpointers array<binary>"
    )
    columns = (
        _cast_to_string("conv_id"),
        "part",
        "n_parts",
        _cast_to_string("turn"),
        "role",
        "text",
        "fault",
    )
    results = sorted_rows.select(*columns).mapInPandas(
        partial(_search_parts, costs=costs), schema
    )
    return results.withColumn(
        "conv_id", F.col("conv_id").cast(rows.schema["conv_id"].dataType)
    )


def _backtrack_best_path(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Fill in the moves and states of the minimum-cost path across the spilled parts of each oversized conversation."""

    def resolve_boundaries(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[tuple, int]]:
        for conv_id, summaries in groupby(_rows(batches), attrgetter("conv_id")):
            frontiers = (
                [[path.tolist() for path in paths] for paths in part.exits]
                for part in summaries
            )
            for part, entry_exit in enumerate(
                pairwise(find_boundary_states(frontiers, costs))
            ):
                yield (conv_id, part, *entry_exit), _ROW_BYTES

    @F.pandas_udf("moves array<string>, states array<int>")
    def backtrack(backpointers: pd.Series, states: pd.Series) -> pd.DataFrame:
        paths = [
            trace_back(array("H", packed), state)
            for packed, state in zip(backpointers, states)
        ]
        return pd.DataFrame(paths, columns=["moves", "states"])

    sorted_parts = (
        parts.select(_cast_to_string("conv_id"), "part", "exits")
        .repartition("conv_id")
        .sortWithinPartitions(*_PART_KEYS)
    )
    boundaries = (
        sorted_parts.mapInPandas(
            lambda batches: _batch_rows(resolve_boundaries(batches)),
            "conv_id string, part long, entry int, exit int",
        )
        .withColumn("conv_id", F.col("conv_id").cast(parts.schema["conv_id"].dataType))
        .select(_null_safe_conversation_key(), "part", "entry", "exit")
    )
    joined = join_dimension(
        parts.select("*", _null_safe_conversation_key()),
        materialize(boundaries),
        ["conversation", "part"],
        spread_by="part",
    )
    path = backtrack(F.col("backpointers")[F.col("entry")], "exit")
    return joined.withColumn("path", path).withColumns(
        {name: F.col("path")[name] for name in ("moves", "states")}
    )


def _with_edits(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def build_edit(code: Column, role: Column, row: Column | None = None) -> Column:
        input_types = {"turn": "long", "given_role": "string", "fault": "string"}
        values = (
            [F.lit(None)] * 3
            if row is None
            else [row["turns"], row["roles"], row["faults"]]
        )
        base_cost = (
            F.when(code == "I", costs.insert)
            .when(code == "R", costs.rerole)
            .otherwise(0)
        )
        truncation_penalty = F.when(values[2] == TRUNCATED, costs.truncated).otherwise(
            0
        )
        return F.struct(
            code.alias("edit"),
            *(
                value.cast(data_type).alias(name)
                for value, (name, data_type) in zip(values, input_types.items())
            ),
            role.alias("role"),
            (F.lit("") if row is None else row["texts"]).alias("text"),
            F.when(code == "D", costs.delete)
            .otherwise(base_cost + truncation_penalty)
            .alias("cost"),
        )

    def get_role(is_user: Column) -> Column:
        return F.when(is_user, "user").otherwise("assistant")

    def build_row_edits(row: Column) -> Column:
        code = F.right(row["moves"], F.lit(1))
        row_edit = build_edit(
            code,
            F.when(code == "R", get_role(row["states"] == USER)).when(
                code == "K", row["roles"]
            ),
            row,
        )
        insert_edit = build_edit(F.lit("I"), get_role(row["states"] != USER))
        return F.when(
            row["moves"].startswith("I"), F.array(insert_edit, row_edit)
        ).otherwise(F.array(row_edit))

    row_edits = F.flatten(
        F.transform(
            F.arrays_zip("turns", "roles", "texts", "faults", "moves", "states"),
            build_row_edits,
        )
    )
    n_missing = F.lit([CLOSING_INSERTS[state] for state in STATES])[
        F.element_at("states", -1)
    ]
    n_missing = F.when(F.col("part") == F.col("n_parts") - 1, n_missing).otherwise(0)
    closing_edits = F.slice(
        F.array(
            *(build_edit(F.lit("I"), F.lit(role)) for role in ("user", "assistant"))
        ),
        3 - n_missing,
        n_missing,
    )
    return parts.select(
        *_PART_KEYS, "n_parts", F.concat(row_edits, closing_edits).alias("edits")
    )


def _search_parts(
    batches: Iterator[pd.DataFrame], costs: EditCosts
) -> Iterator[pd.DataFrame]:
    """Run the edit search on each part of the sorted rows, carrying search state across batch boundaries."""

    def search_part(key: tuple, group: Iterable[tuple]) -> tuple[tuple, int]:
        is_single_part = key[2] == 1
        searches = [
            EditPathSearch(costs, state)
            for state in ([START] if is_single_part else STATES)
        ]
        rows = []
        for row in group:
            rows.append((row.turn, row.role, row.text, row.fault))
            for search in searches:
                search.add(
                    row.role[:1],
                    row.fault in (BLANK, DUPLICATE),
                    row.fault == TRUNCATED,
                )
        if is_single_part:
            result = (
                *trace_back(
                    searches[0].backpointers,
                    find_best_final_state(searches[0].frontier(), costs),
                ),
                None,
                None,
            )
        else:
            result = (
                None,
                None,
                [search.frontier() for search in searches],
                [bytes(search.backpointers) for search in searches],
            )
        return (*key, *map(list, zip(*rows)), *result), sum(
            _ROW_BYTES + len(row[2]) for row in rows
        )

    return _batch_rows(
        search_part(*part)
        for part in groupby(_rows(batches), attrgetter("conv_id", "part", "n_parts"))
    )


def _cast_to_string(name: str) -> Column:
    # pandas would convert an integer column containing nulls to floats, losing precision.
    return F.col(name).cast("string")


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    return (row for batch in batches for row in batch.itertuples(index=False))


def _batch_rows(sized_rows: Iterable[tuple[tuple, int]]) -> Iterator[pd.DataFrame]:
    rows, total_bytes = [], 0
    for row, size in sized_rows:
        rows.append(row)
        if (total_bytes := total_bytes + size) >= BATCH_BYTES:
            yield pd.DataFrame(rows)
            rows, total_bytes = [], 0
    if rows:
        yield pd.DataFrame(rows)
