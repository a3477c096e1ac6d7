"""Test conversation repair against an exhaustive edit script search. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import count_rows_by
from tests.support import get_physical_plan, settings
from wardbook.llm import conversation_repair
from wardbook.llm.conversation_repair import repair_conversations, repaired_turns
from wardbook.llm.queries import repair_digests
from wardbook.llm.turn_edits import (
    CLOSING_INSERTS,
    EditCosts,
    EditPathSearch,
    find_best_final_state,
    trace_back,
)
from wardbook.operators.sizing import create_small_dataframe

SCHEMA = "conv_id long, turn long, role string, text string"


def find_min_cost_edit_script(rows, costs=EditCosts()):
    """Return (cost, script, turns) for the cheapest well-formed repair, breaking ties lexicographically by script."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, position, turns = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if (position, initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, turns
        steps = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(rows):
            role, text, fault = rows[position]
            steps.append((costs.delete, "D", 1, []))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * (fault == "truncated")
                steps.append((penalty, "K", 1, [(role, text)]))
                steps += [
                    (penalty + costs.rerole, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for step_cost, op, rows_consumed, new_turns in steps:
            heapq.heappush(
                heap,
                (
                    cost + step_cost,
                    script + op,
                    position + rows_consumed,
                    (*turns, *new_turns),
                ),
            )


def compute_expected_repairs(rows):
    """Compute the expected digest row and repaired turns for each conversation."""
    conversations = defaultdict(list)
    digests = Counter()
    repaired = Counter()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        classified_rows = []
        for _, _, role, text in sorted(conv_rows):
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            is_duplicate = (role, text) in [row[:2] for row in classified_rows]
            fault = (
                "duplicate"
                if is_duplicate
                else "truncated" if last_char not in ".!?" else None
            )
            classified_rows.append((role, text, fault if last_char else "blank"))
        turn_numbers = {
            turn for has_turn_number, turn, _, _ in conv_rows if has_turn_number
        }
        num_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(row[2] == fault for row in classified_rows)
            for fault in ("blank", "duplicate", "truncated")
        ]
        num_invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(classified_rows)
        )
        cost, script, turns = find_min_cost_edit_script(classified_rows)
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest()
        digests[
            conv_id,
            num_gaps,
            *fault_counts,
            num_invalid_transitions,
            cost,
            script,
            digest,
        ] += 1
        repaired.update((conv_id, i, *turn) for i, turn in enumerate(turns))
    return digests, repaired


def generate_rows(seed=1):
    rng, rows = random.Random(seed), []
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, "User", "agent"]
    texts = [
        "Yes.",
        "Really?\n",
        "Stop! ",
        "and then",
        "é😀",
        "",
        " \t\r",
        None,
        "\x1c",
        "a\nb.",
    ]
    for conv_id in [*range(150), None, 2**62 + 1]:
        for turn in range(70 if conv_id in (7, None) else rng.randint(1, 9)):
            turn_number = rng.choice([turn] * 6 + [None, turn + 3, 2**60 + turn])
            text = rng.choice(texts) if rng.random() < 0.5 else f"Turn {turn}."
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [2]
            )
    rows += [
        (200, 0, "user", "word " * 50_000),
        (200, 1, "assistant", "word " * 50_000 + "end."),
    ]
    rows += (
        [(201, 5, "user", "Again.")] * 40
        + [(202, None, "user", " ")] * 12
        + [(203, 0, "system", "Be kind.")]
    )
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 9, 1, 0), EditCosts(0, 2, 1, 2), EditCosts(6, 3, 3, 1)],
)
def test_search_finds_first_min_cost_script_for_all_short_conversations(costs):
    turn_types = [*product("suat", [None, "truncated"]), ("u", "blank")]
    for conversation in (
        rows for length in range(5) for rows in product(turn_types, repeat=length)
    ):
        search = EditPathSearch(costs)
        for initial, fault in conversation:
            search.add(initial, fault == "blank", fault == "truncated")
        final_state = find_best_final_state(search.frontier(), costs)
        script = (
            "".join(trace_back(search.backpointers, final_state)[0])
            + "I" * CLOSING_INSERTS[final_state]
        )
        assert (
            script
            == find_min_cost_edit_script(
                [(initial, "", fault) for initial, fault in conversation], costs
            )[1]
        )


@pytest.mark.parametrize("rows_per_part", [3, 1024])
def test_repairs_match_reference_regardless_of_part_and_batch_boundaries(
    spark, rows_per_part
):
    rows = generate_rows()
    turns_df = create_small_dataframe(spark, rows, SCHEMA).repartition(3)
    turns_df = turns_df.withColumns(
        {
            name: F.lit(name)
            for name in ("part", "fault", "count", "edits", "conversation")
        }
    )
    expected_digests, expected_turns = compute_expected_repairs(rows)
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.wardbook.hotKeyRows": "30",
        },
    ):
        assert (
            count_rows_by(repair_digests(turns_df, rows_per_part), "*")
            == expected_digests
        )
        parts_df = repair_conversations(turns_df, rows_per_part=rows_per_part)
        assert (
            count_rows_by(repaired_turns(parts_df), "conv_id", "turn", "role", "text")
            == expected_turns
        )


def test_edits_record_operation_applied_to_each_row(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 3, "tool", "Hello"),
        (1, 4, "user", "Well?"),
    ]
    rows += [(1, 5, "assistant", "Fine."), (1, 6, "user", "Bye.")]
    parts_df = repair_conversations(create_small_dataframe(spark, rows, SCHEMA))
    assert list(map(tuple, parts_df.first().edits)) == [
        ("K", 0, "user", None, "user", "Hi.", 0),
        ("D", 1, "user", "duplicate", None, "Hi.", 4),
        ("R", 3, "tool", "truncated", "assistant", "Hello", 6),
        ("K", 4, "user", None, "user", "Well?", 0),
        ("K", 5, "assistant", None, "assistant", "Fine.", 0),
        ("K", 6, "user", None, "user", "Bye.", 0),
        ("I", None, None, None, "assistant", "", 3),
    ]
    assert (
        "MapInPandas" in get_physical_plan(parts_df)
        and get_physical_plan(parts_df).count(") Exchange") == 1
    )


def test_skewed_conversation_search_is_distributed_across_tasks(spark, monkeypatch):
    search_results = []
    original_search = conversation_repair._searched
    monkeypatch.setattr(
        conversation_repair,
        "_searched",
        lambda *args: search_results.append(original_search(*args))
        or search_results[-1],
    )
    rows = [
        (1, None, ("user", "assistant")[i % 2], f"Turn {i % 900}.")
        for i in range(3_000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            repair_conversations(
                create_small_dataframe(spark, rows, SCHEMA), rows_per_part=50
            ).count()
            == 60
        )
        rows_per_task = count_rows_by(
            search_results[0].select(F.spark_partition_id()), "*"
        )
    assert len(rows_per_task) == 3 and max(rows_per_task.values()) < 35
    assert set(
        count_rows_by(
            search_results[0].selectExpr(
                "transform(backpointers, each -> length(each))"
            ),
            "*",
        )
    ) == {((100,) * 4,)}


def test_empty_input_returns_no_rows_and_zero_insert_cost_is_rejected(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    assert (
        repair_digests(empty_df).count()
        == repaired_turns(repair_conversations(empty_df)).count()
        == 0
    )
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
