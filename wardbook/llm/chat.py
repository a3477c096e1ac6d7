r"""Format conversations as training text with a loss mask.

Each turn is rendered as ``<|im_start|>ROLE\nTEXT<|im_end|>\n``. Roles and texts are escaped by inserting a
backslash after every ``<`` that precedes ``|`` or a backslash, so messages cannot inject turn markers and the
original is always recoverable. A newline in a role is escaped as ``<``, a backslash and ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import prefix_sums, with_slicer
from wardbook.llm.reply_trees import TURNS_PER_PART, select_best_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_ESCAPE = "<\\"
_ESCAPED_LINE_BREAK = _ESCAPE + "n"


def format_reply_trees(
    messages: DataFrame,
    per_tree: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return each branch chosen by ``select_best_branches`` with its ``formatted`` text and ``loss_spans``.

    Spans hold the ``start`` and exclusive ``end`` code point offsets of the text of every turn whose role is
    in ``loss_roles``; an empty text has an empty span. See ``select_best_branches`` for how malformed rows
    are handled. Trees and conversations may be any size: a conversation longer than ``turns_per_part`` is
    split into parts whose texts concatenate to the full text, with spans relative to the start of each part.
    """

    def escape_turn(turn: Column) -> Column:
        role = F.replace(_escape(turn["role"]), F.lit("\n"), F.lit(_ESCAPED_LINE_BREAK))
        return F.struct(
            F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
            _escape(turn["text"]).alias("text"),
            turn["role"].isin(*loss_roles).alias("is_learned"),
        )

    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return F.when(
            turn["is_learned"],
            F.struct((end - F.length(turn["text"])).alias("start"), end.alias("end")),
        )

    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["text"], F.lit(TURN_END))
    )
    turn_ends = prefix_sums(F.transform(rendered_turns, lambda turn: F.length(turn)))
    return (
        select_best_branches(messages, per_tree, turns_per_part)
        .withColumn("turns", F.transform("turns", escape_turn))
        .withColumn("formatted", F.array_join(rendered_turns, ""))
        .withColumn(
            "loss_spans",
            F.array_compact(F.zip_with("turns", turn_ends, build_loss_span)),
        )
        .drop("turns")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.get(F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2), i)
            for i in (0, 1)
        )
        role = F.replace(role, F.lit(_ESCAPED_LINE_BREAK), F.lit("\n"))
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each span in a formatted conversation."""
    texts = with_slicer(
        formatted,
        lambda slicer: F.transform(
            spans, lambda span: slicer(span["start"], span["end"])
        ),
    )
    return F.when(formatted.isNotNull(), F.transform(texts, _unescape))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit(_ESCAPE), F.lit("<"))
