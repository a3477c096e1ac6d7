"""Fit a Bayesian network over string columns from value counts, and sample rows from it.

Each field is conditioned on a few earlier fields that all appear together in an earlier conditional probability
table. Because the network is decomposable, every sampled context (combination of parent values) was observed in
training, and each table is reproduced without bias. When a field acts as a parent, its rare values are pooled,
which bounds the number of contexts and prevents any context from identifying a single row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.draws import HASH_BITS, uniform_hash
from wardbook.functions.literals import string_array
from wardbook.operators.joins import join_dimension
from wardbook.sources.scratch import materialize

MAX_PARENTS = 3

# Values below this relative frequency are pooled, leaving at most 100 unpooled values per field.
MIN_COMMON_FREQUENCY = 0.01

# Row limit for broadcasting a field's probability table. Exploding into slots adds at most 65 rows per context.
MAX_BROADCAST_VALUES = 200_000

_ROWS_PER_CONTEXT = 20
_MAX_CONTEXTS = 4_096
_NUM_SLOTS = 64
_ROWS_PER_TASK = 50_000


def fit_network(
    df: DataFrame, fields: Sequence[str], details: Mapping[str, str]
) -> DataFrame:
    """Fit a network to the non-null string columns ``fields``, returning one row per field, context and value.

    ``details`` maps each additional column to the one field whose exact value it depends on. Each row holds the
    field's sampling order (``step``), its ``parents``, their values (``context``), the ``value`` and its ``count``,
    the ``label`` that encodes it as a parent, and its cumulative probability range in the context (``low`` to ``high``).
    """
    row_count = df.count()
    counts_df = (
        df.unpivot([], list(fields), "field", "value").groupBy("field", "value").count()
    )
    common_rows = sorted(
        counts_df.where(F.col("count") >= MIN_COMMON_FREQUENCY * row_count).collect()
    )
    common_values = {
        field: [row.value for row in common_rows if row.field == field]
        for field in fields
    }
    labels = {
        _label_column_name(field): F.array_position(
            string_array(common_values[field]), F.col(field)
        )
        for field in fields
    }
    encoded_df = df.withColumns(labels)
    cardinalities = {field: len(common_values[field]) + 1 for field in fields}
    network = _choose_parents(
        _compute_pairwise_dependence(encoded_df, cardinalities),
        cardinalities,
        min(row_count / _ROWS_PER_CONTEXT, _MAX_CONTEXTS),
    )
    parent_cols = {
        field: list(map(_label_column_name, parents))
        for field, parents in network.items()
    }
    parent_cols |= {detail: [field] for detail, field in details.items()}

    def build_entry_sql(step: int, field: str) -> str:
        parents_sql = ", ".join(parent_cols[field])
        label_sql = _label_column_name(field) if field in cardinalities else "0L"
        metadata_sql = f"{step} AS step, '{field}' AS field, '{parents_sql}' AS parents"
        return f"struct({metadata_sql}, {_context_key_sql(parents_sql)} AS context, {field} AS value, {label_sql} AS label)"

    entries_df = encoded_df.selectExpr(
        f"inline(array({', '.join(build_entry_sql(*item) for item in enumerate(parent_cols))}))"
    )
    context_window = Window.partitionBy("step", "context")
    running_total = F.sum("count").over(context_window.orderBy("value"))
    context_total = F.sum("count").over(context_window)
    cdf_bounds = {
        "low": (running_total - F.col("count")) / context_total,
        "high": running_total / context_total,
    }
    return entries_df.groupBy(entries_df.columns).count().withColumns(cdf_bounds)


def sample_rows(
    model: DataFrame, num_rows: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample ``num_rows`` rows (default: the training row count) from a stored model, with ``row_no`` starting at 1.

    Each row is determined by its row number and ``seed``, so reruns and task retries give the same result.
    """
    value_count = F.count("*").alias("values")
    steps = sorted(
        model.groupBy("step", "field", "parents")
        .agg(value_count, F.sum("count"))
        .collect()
    )
    if not steps:
        raise ValueError("the model was learned from no rows")
    num_rows = steps[0][-1] if num_rows is None else num_rows
    samples_df = model.sparkSession.range(
        1, num_rows + 1, numPartitions=num_rows // _ROWS_PER_TASK + 1
    ).toDF("row_no")
    for step, field, parents, table_size, _ in steps:
        # Explode each value into every slot of the unit interval that it overlaps, so sampling becomes an equi-join.
        slot = F.explode(F.sequence(_slot("low"), _slot("high"))).alias("slot")
        output_cols = F.col("value").alias(field), F.col("label").alias(
            _label_column_name(field)
        )
        lookup_df = model.where(F.col("step") == step).select(
            "context", slot, "low", "high", *output_cols
        )
        uniform_sample = uniform_hash(["row_no"], f"{field}:{seed}") / (1 << HASH_BITS)
        join_keys = {
            "context": F.expr(_context_key_sql(parents)),
            "slot": _slot("point"),
        }
        keyed_df = samples_df.withColumn("point", uniform_sample).withColumns(join_keys)
        if table_size <= MAX_BROADCAST_VALUES:
            candidates_df = keyed_df.join(F.broadcast(lookup_df), ["context", "slot"])
        else:
            # Materialize first, or hot key detection would recompute all previously sampled fields.
            candidates_df = join_dimension(
                materialize(keyed_df),
                lookup_df,
                ["context", "slot"],
                "inner",
                spread_by="row_no",
            )
        samples_df = candidates_df.where("low <= point AND point < high").drop(
            "context", "slot", "point", "low", "high"
        )
    return samples_df.select("row_no", *(step.field for step in steps))


def _label_column_name(field: str) -> str:
    return f"{field}_label"


def _context_key_sql(parents_sql: str) -> str:
    return f"concat_ws(',', {parents_sql or 'NULL'})"


def _slot(probability_col: str) -> Column:
    return F.floor(F.col(probability_col) * _NUM_SLOTS)


def _compute_pairwise_dependence(
    encoded_df: DataFrame, cardinalities: Mapping[str, int]
) -> dict[frozenset, float]:
    """Score each field pair by the sum of squared deviations of its label counts from those expected under independence."""
    pairs = list(combinations(cardinalities, 2))
    stack_args = ", ".join(
        f"{index}, {_label_column_name(a)}, {_label_column_name(b)}"
        for index, (a, b) in enumerate(pairs)
    )
    stacked_df = encoded_df.selectExpr(f"stack({len(pairs)}, {stack_args})")
    crosstabs = [np.zeros((cardinalities[a], cardinalities[b])) for a, b in pairs]
    for index, row, column, count in (
        stacked_df.groupBy(stacked_df.columns).count().collect()
    ):
        crosstabs[index][row, column] = count
    residuals = (
        table - np.outer(table.sum(axis=1), table.sum(axis=0)) / max(table.sum(), 1)
        for table in crosstabs
    )
    return {
        frozenset(pair): float(np.square(residual).sum())
        for pair, residual in zip(pairs, residuals)
    }


def _choose_parents(
    dependence_scores: Mapping[frozenset, float],
    cardinalities: Mapping[str, int],
    max_contexts: float,
) -> dict[str, tuple[str, ...]]:
    """Build a network greedily from each possible root field, and return the one with the highest total dependence."""

    def score_family(family: tuple[str, tuple[str, ...]]) -> float:
        return sum(
            dependence_scores[frozenset((family[0], parent))] for parent in family[1]
        )

    def build_network(root: str) -> dict[str, tuple[str, ...]]:
        network = {root: ()}
        while remaining := [field for field in cardinalities if field not in network]:
            candidates = [
                parent_set
                for child, parents in network.items()
                for num_parents in range(1, MAX_PARENTS + 1)
                for parent_set in combinations((*parents, child), num_parents)
                if num_parents == 1
                or math.prod(map(cardinalities.get, parent_set)) <= max_contexts
            ]
            network.update(
                [
                    max(
                        (
                            (field, parent_set)
                            for field in remaining
                            for parent_set in candidates
                        ),
                        key=score_family,
                    )
                ]
            )
        return network

    return max(
        map(build_network, cardinalities),
        key=lambda network: sum(map(score_family, network.items())),
    )
