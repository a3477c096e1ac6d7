"""Gap-based sessionization that groups events into runs (sessions) and handles arbitrarily late events.

Spark's session windows require a watermark and can't retract a session that a late event has changed.
Instead, each key's runs are kept in state. They are at least one gap apart, so the time span bounds their number.
A Python call costs far more than merging one key's runs, so keys are hashed into groups that share a call.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardbook.sources.stored_table import DELETED_COLUMN
from wardbook.streaming.feeds import combine_within_partitions

KEY_GROUPS = 4_096

_STATE_SCHEMA = "keys array<string>, firsts array<bigint>, lasts array<bigint>, events array<bigint>"
_RUN_AGGREGATIONS = {"first": "min", "last": "max", "events": "sum"}


def run_changes(
    events: DataFrame,
    key: str,
    time: str,
    gap_seconds: int,
    key_groups: int = KEY_GROUPS,
) -> DataFrame:
    """Return a change stream of the runs that each micro-batch inserts, updates or deletes (flagged ``is_deleted``).

    An event joins the previous event's run if it occurs less than ``gap_seconds`` later. Each run has its
    ``key``, its ``first`` and ``last`` event times, and a count of ``events``. Event times must be non-null
    and are truncated to whole seconds.

    A task loads the runs of one of the ``key_groups`` at a time. The group count doesn't affect results, but must
    not change when resuming from a checkpoint.
    """

    def aggregate_by_period(partial_runs: pa.Table) -> pa.Table:
        grouped = partial_runs.group_by(["key", "period"], use_threads=False).aggregate(
            list(_RUN_AGGREGATIONS.items())
        )
        return grouped.rename_columns(
            {f"{name}_{agg_func}": name for name, agg_func in _RUN_AGGREGATIONS.items()}
        )

    def merge_runs(partial_runs: Iterable[tuple]) -> list[tuple]:
        runs = []
        for start, end, count in sorted(partial_runs):
            if runs and start - runs[-1][1] < gap_seconds:
                start, prev_end, prev_count = runs.pop()
                end = max(end, prev_end)
                count = count + prev_count
            runs.append((start, end, count))
        return runs

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        prev_runs = _group_rows_by_key(state.get if state.exists else ())
        updated_runs = {}
        changes = []
        for batch in batches:
            columns = batch["key"].to_numpy(object, na_value=None), *(
                batch[name].tolist() for name in _RUN_AGGREGATIONS
            )
            for run_key, partial_runs in _group_rows_by_key(columns).items():
                updated_runs[run_key] = merge_runs(
                    [*updated_runs.get(run_key, prev_runs[run_key]), *partial_runs]
                )
        state_rows = (
            (run_key, *run)
            for run_key, runs in (prev_runs | updated_runs).items()
            for run in runs
        )
        state.update(tuple(map(list, zip(*state_rows))))
        for run_key, runs in updated_runs.items():
            start_times = {start for start, _, _ in runs}
            changes += [
                (run_key, *run, False)
                for run in set(runs).difference(prev_runs[run_key])
            ]
            changes += [
                (run_key, *run, True)
                for run in prev_runs[run_key]
                if run[0] not in start_times
            ]
        yield pd.DataFrame(changes, columns=["key", *_RUN_AGGREGATIONS, DELETED_COLUMN])

    # A key's events in the same gap-sized period always share a run, so they are pre-aggregated before the shuffle.
    epoch_seconds = F.unix_seconds(time)
    partial_runs_df = events.select(
        F.col(key).cast("string"),
        F.floor(epoch_seconds / gap_seconds),
        epoch_seconds,
        epoch_seconds,
        F.expr("1L"),
    )
    output_schema = f"key string, first bigint, last bigint, events bigint, {DELETED_COLUMN} boolean"
    return (
        combine_within_partitions(
            partial_runs_df.toDF("key", "period", *_RUN_AGGREGATIONS),
            aggregate_by_period,
        )
        .withColumn("key_group", F.pmod(F.xxhash64("key"), F.lit(key_groups)))
        .groupBy("key_group")
        .applyInPandasWithState(
            update_state,
            output_schema,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns({name: F.timestamp_seconds(name) for name in ("first", "last")})
        .select(
            F.col("key").cast(events.schema[key].dataType).alias(key),
            *_RUN_AGGREGATIONS,
            DELETED_COLUMN,
        )
    )


def _group_rows_by_key(
    columns: Iterable[Iterable],
) -> defaultdict[str | None, list[tuple]]:
    """Convert columns to rows, grouping the remaining values by the first column."""
    rows_by_key = defaultdict(list)
    for row in zip(*columns):
        rows_by_key[row[0]].append(row[1:])
    return rows_by_key
