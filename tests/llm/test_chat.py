"""Test reply trees against a leaf-to-root traversal and round-trip the chat template. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import count_rows_by
from wardbook.llm.chat import format_reply_trees, extract_span_texts, parse_turns
from wardbook.llm.queries import chat_digests
from wardbook.llm.reply_trees import as_reply_chains, select_best_branches
from wardbook.operators.sizing import create_small_dataframe

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_branches(rows, per_tree):
    messages = {row[:2]: row for row in rows}
    branches = defaultdict(list)
    for tree_id, leaf_id in set(messages) - {(row[0], row[2]) for row in rows}:
        path = [messages[tree_id, leaf_id]]
        while (tree_id, path[0][2]) in messages and len(path) <= len(rows):
            path.insert(0, messages[tree_id, path[0][2]])
        if len(path) <= len(rows):
            branches[tree_id].append(
                (
                    -sum(row[5] or 0 for row in path) / len(path),
                    -len(path),
                    leaf_id,
                    path,
                )
            )
    return {
        (
            tree_id,
            rank,
            leaf_id,
            -neg_score,
            tuple((row[3] or "", row[4] or "") for row in path),
        ): 1
        for tree_id, candidates in branches.items()
        for rank, (neg_score, _, leaf_id, path) in enumerate(
            sorted(candidates)[:per_tree], 1
        )
    }


@pytest.mark.parametrize("per_tree", [3, None])
def test_branches_match_reference_on_random_and_edge_case_trees(
    spark, at_scale, per_tree
):
    rng = random.Random(5)
    rows = [
        (
            tree_id,
            i,
            rng.randrange(max(i - lookback, 0), i) if i else None,
            "user",
            str(i),
            rng.choice([None, 1, 2]),
        )
        for tree_id, size, lookback in [
            (1, 1, 1),
            (2, 17, 1),
            (3, 16, 1),
            (4, 40, 3),
            (5, 60, 60),
            (None, 9, 2),
        ]
        for i in range(size)
    ]
    rows += [(6, i, 0 if i else None, None, None, 1.0) for i in range(100)]
    orphan_edges = [(7, 1, 99), (7, 2, 1)]
    cycle_edges = [(7, 3, 4), (7, 4, 3), (7, 5, 4), (8, 1, 1)]
    rows += [(*edge, "user", "odd", 0.0) for edge in orphan_edges + cycle_edges]
    messages_df = create_small_dataframe(
        spark,
        [*rows, *rows[:30], (1, 0, None, "user", "restated", -5.0)],
        MESSAGE_SCHEMA,
    )
    branches_df = select_best_branches(
        messages_df.withColumns({name: F.lit(1) for name in ("node", "rank", "turns")}),
        per_tree,
    )
    assert count_rows_by(
        branches_df.drop("part", "n_parts"), "*"
    ) == compute_expected_branches(rows, per_tree)


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(6)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "\n",
        "n",
        "é😀",
        "assistant",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(2)
        ]
        for _ in range(400)
    ]
    chats[0] = [("user", "Hi <|x|>"), ("assistant", "Hé")]
    chats[1] = [("assistant", "long " * 100_000)]
    rows = [
        (tree_id, i, i - 1, *turn, None)
        for tree_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_reply_trees(
        create_small_dataframe(spark, rows, MESSAGE_SCHEMA)
    )
    text = F.col("formatted")
    spans = F.col("loss_spans")
    results = sorted(
        formatted_df.select(
            "tree_id", text, spans, parse_turns(text), extract_span_texts(text, spans)
        ).collect()
    )
    assert (
        results[0].formatted
        == "<|im_start|>user\nHi <\\|x|><|im_end|>\n<|im_start|>assistant\nHé<|im_end|>\n"
    )
    assert results[0].loss_spans == [(59, 61)]
    for turns, (_, formatted_text, _, parsed_turns, loss_texts) in zip(
        chats, results, strict=True
    ):
        assert formatted_text.count("<|") == 2 * len(turns) and parsed_turns == turns
        assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_flat_conversations_keep_every_row_in_order(spark):
    rows = [
        (1, None, None, "z"),
        (1, 7, "assistant", "é"),
        (1, 7, "assistant", "é"),
        (1, 2, "user", None),
    ]
    digests_df = chat_digests(
        create_small_dataframe(
            spark, [*rows, (None, 0, "user", "a")], TURN_SCHEMA
        ).withColumn("score", F.lit("x"))
    )
    assert set(
        count_rows_by(
            digests_df,
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
        )
    ) == {
        (1, 4, digest("user\n\nassistant\né\nassistant\né\n\nz\n"), 2, digest("éé")),
        (None, 1, digest("user\na\n"), 0, digest("")),
    }


def test_splitting_long_conversations_preserves_digests(spark, at_scale):
    turns_by_conv = {
        1: range(-3, 27),
        None: [i // 3 * 2 for i in range(29)],
        2: range(4),
        3: range(5),
        4: [0, 0, 2],
    }
    turns_by_conv |= {5: [-(2**63), 2**63 - 1], 6: [-(2**63)]}
    chats = {
        conv_id: sorted(
            (turn, ("user", "assistant")[i % 2], f"<|é{i % 4}")
            for i, turn in enumerate(turn_numbers)
        )
        for conv_id, turn_numbers in turns_by_conv.items()
    }
    turns_df = create_small_dataframe(
        spark,
        [(conv_id, *row) for conv_id, rows in chats.items() for row in reversed(rows)],
        TURN_SCHEMA,
    )
    expected = {}
    for conv_id, rows in chats.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        loss_text = "".join(text for _, role, text in rows if role == "assistant")
        markup_chars = len("<|im_start|>\\<|im_end|>") * len(rows)
        expected[
            conv_id,
            len(rows),
            digest(full_text),
            len(loss_text),
            digest(loss_text),
            len(full_text) + markup_chars,
        ] = 1
    assert count_rows_by(chat_digests(turns_df, turns_per_part=4), "*") == expected


def test_skewed_conversation_formatting_is_distributed_across_tasks(spark, at_scale):
    turns_df = spark.range(120).selectExpr(
        "0L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    parts_df = format_reply_trees(as_reply_chains(turns_df), turns_per_part=2)
    rows_per_task = count_rows_by(
        parts_df.withColumn("task", F.spark_partition_id()), "task"
    )
    assert rows_per_task.total() == 60 and max(rows_per_task.values()) < 30


def test_empty_input_returns_no_conversations(spark):
    assert not count_rows_by(
        chat_digests(create_small_dataframe(spark, [], TURN_SCHEMA)), "*"
    )


def test_null_text_sorts_as_empty_string_when_turn_numbers_tie(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, empty_text in ((1, None), (2, ""))
        for text in (empty_text, "a")
    ]
    assert (
        len(
            count_rows_by(
                chat_digests(create_small_dataframe(spark, rows, TURN_SCHEMA)),
                "turns_sha256",
            )
        )
        == 1
    )
