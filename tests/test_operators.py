"""Tests for the generic operators against brute-force results on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from wardbook.operators import components, numbering, windows
from wardbook.operators.components import connected_components
from wardbook.operators.intervals import with_spells
from wardbook.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from wardbook.operators.joins import KeyBloomFilter, join_one_to_many, join_dimension
from wardbook.operators.pagerank import pagerank
from wardbook.operators.raking import rake
from wardbook.operators.similarity import jaccard_similarity_join
from wardbook.operators.sizing import (
    HOT_ROWS_SETTING,
    find_hot_keys,
    is_small,
    create_small_dataframe,
)
from wardbook.operators.slots import (
    first_n_per_group,
    concat_ordered_entries,
    collect_slot_arrays,
)
from wardbook.sources.scratch import materialize

FIRST_DAY = date(2020, 1, 1)
SCHEMA = "id bigint, key string, day date, value int"


def generate_skewed_rows(seed, count=400):
    rng = random.Random(seed)
    keys = ["hot"] * 30 + [None] * 10 + [f"key{i}" for i in range(40)]
    return [
        (
            i,
            rng.choice(keys),
            FIRST_DAY + timedelta(days=rng.randrange(25)),
            rng.choice([None, *range(-3, 9)]),
        )
        for i in range(count)
    ]


def get_max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def dominated(spark):
    """Yield 60,000 rows with the same date, half sharing one key, with a threshold that makes it a hot key."""
    with settings(spark, {HOT_ROWS_SETTING: "1000"}):
        key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
        yield spark.range(60_000).select(
            "id", key.alias("key"), F.lit(FIRST_DAY).alias("moment")
        )


def test_is_small_uses_total_input_size(spark):
    small_df = spark.range(100)
    large_df = spark.range(10**9)
    assert is_small(
        small_df.join(small_df, "id").join(small_df, "id").join(small_df, "id")
    )
    assert not is_small(small_df.join(large_df.limit(1), "id"))
    assert not is_small(spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int"))


def test_detects_hot_keys_and_scales_salt_buckets_with_row_count(
    spark, at_scale, dominated
):
    df = dominated.select("key").union(spark.range(3_000).select(F.lit(-1)))
    hot_keys = find_hot_keys(df, ["key"])
    assert collect_sorted_rows(
        df.where(hot_keys.test()).select("key", hot_keys.slices()).distinct()
    ) == [(-1, 16), (0, 32)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join(spark, either_plan, how):
    facts = create_small_dataframe(spark, generate_skewed_rows(1), SCHEMA)
    dimension = create_small_dataframe(
        spark,
        [("hot", 1), ("key1", 2), (None, 3), ("unused", 4)],
        "key string, label int",
    )
    assert collect_sorted_rows(
        join_dimension(facts, dimension, "key", how, spread_by="id")
    ) == collect_sorted_rows(facts.join(dimension, "key", how))


def test_join_one_to_many_matches_plain_left_join(spark, either_plan):
    parents = create_small_dataframe(
        spark, [("hot", 1), ("key1", 2), ("childless", 3)], "key string, label int"
    )
    children = create_small_dataframe(spark, generate_skewed_rows(1, count=60), SCHEMA)
    assert collect_sorted_rows(
        join_one_to_many(parents, children, "key", spread_by="id")
    ) == collect_sorted_rows(parents.join(children, "key", "left"))


def test_join_dimension_rejects_join_types_that_duplicate_dimension_rows(spark):
    with pytest.raises(ValueError, match="join type"):
        join_dimension(spark.range(1), spark.range(1), "id", "full", spread_by="id")


def test_hot_key_is_distributed_across_partitions(spark, at_scale, dominated):
    measures = {"rows": windows.total(F.lit(1))}
    joined_df = join_dimension(
        dominated, spark.range(60_000).toDF("key"), "key", "inner", spread_by="id"
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_share(joined_df) < 0.25
    assert (
        get_max_partition_share(
            join_one_to_many(
                spark.range(60_000).toDF("key"), dominated, "key", spread_by="id"
            )
        )
        < 0.25
    )
    assert (
        get_max_partition_share(
            windows.with_group_measures(dominated, ["key"], measures).where("rows > 0")
        )
        < 0.25
    )
    running_df = windows.with_running_measures(
        dominated, ["key"], ["moment"], measures, include_current=True
    )
    assert running_df.where("key = 0").select("rows").distinct().count() == 30_000
    assert get_max_partition_share(running_df.where("rows > 0")) < 0.25
    assert (
        get_max_partition_share(
            numbering.with_row_numbers(dominated, ["key", "id"], "number")
        )
        < 0.25
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_skew(
    spark, at_scale, dominated
):
    filtered_df = KeyBloomFilter(spark.range(10_000).toDF("key"), "key")(
        dominated.repartition(8)
    )
    assert (
        filtered_df.where("key < 10000").count() == 35_000
        and filtered_df.count() < 35_100
    )
    assert get_max_partition_share(filtered_df) < 0.25


def test_bloom_filter_keeps_or_drops_every_row(spark):
    df = create_small_dataframe(spark, [(None,), (1,), (1,), (2,), (3,)], "key long")
    bloom_filter = KeyBloomFilter(df.where("key IS NULL OR key = 1"), "key")
    assert bloom_filter(df).count() == 3 and collect_sorted_rows(
        bloom_filter.dropped(df)
    ) == [(2,), (3,)]


def test_group_measures(spark, either_plan):
    rows = generate_skewed_rows(2)
    measures = {"first": windows.min_measure("id"), "rows": windows.total(F.lit(1))}
    groups = {key: [row[0] for row in rows if row[1] == key] for _, key, _, _ in rows}
    expected = [(*row, min(groups[row[1]]), len(groups[row[1]])) for row in rows]
    assert (
        collect_sorted_rows(
            windows.with_group_measures(
                create_small_dataframe(spark, rows, SCHEMA), ["key"], measures
            )
        )
        == expected
    )


@pytest.mark.parametrize("include_current", [False, True])
def test_running_measures(spark, either_plan, include_current):
    rows, expected = generate_skewed_rows(3), []
    for row in rows:
        preceding = [
            other
            for other in rows
            if other[1] == row[1] and (other[2], other[0]) < (row[2], row[0])
        ]
        values = [
            other[3]
            for other in preceding + [row] * include_current
            if other[3] is not None
        ]
        expected.append(
            (
                *row,
                sum(values) if values else None,
                max(values, default=None),
                min(values, default=None),
            )
        )
    measures = {
        "sum": windows.total("value"),
        "max": windows.max_measure("value"),
        "min": windows.min_measure("value"),
    }
    df = create_small_dataframe(spark, rows, SCHEMA)
    result = windows.with_running_measures(
        df, ["key"], ["day", "id"], measures, include_current=include_current
    )
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize("looking_ahead", [False, True])
def test_as_of_measures(spark, either_plan, looking_ahead):
    rows = [*generate_skewed_rows(4), (999, "hot", None, 0)]
    events = generate_skewed_rows(5)
    expected = []
    for row in rows:
        key_events = [
            event
            for event in events
            if None not in (row[1], row[2], event[3]) and event[1] == row[1]
        ]
        values = [
            event[3]
            for event in key_events
            if (event[2] >= row[2] if looking_ahead else event[2] <= row[2])
        ]
        expected.append((*row, sum(values) if values else None))
    result = windows.with_as_of_measures(
        create_small_dataframe(spark, rows, SCHEMA),
        create_small_dataframe(
            spark, [*events, (999, "hot", None, 5)], SCHEMA
        ).withColumnRenamed("day", "event_day"),
        ["key"],
        F.col("day"),
        {"sum": windows.total("value")},
        looking_ahead=looking_ahead,
    )
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize("count", [0, 400])
def test_row_numbers_and_running_aggregates_follow_sort_order(
    spark, either_plan, count
):
    rows = generate_skewed_rows(6, count)
    df = numbering.with_running_distinct_count(
        create_small_dataframe(spark, rows, SCHEMA), "key", ["day", "id"], "keys"
    )
    df = numbering.with_running_totals(df, ["day", "id"], {"ids": F.col("id")})
    df = numbering.with_row_numbers(df, ["day", "id"], "number")
    rows.sort(key=lambda row: (row[2], row[0]))
    sums = accumulate(row[0] for row in rows)
    expected = [
        (*row, len({seen[1] for seen in rows[:i]}), next(sums), i)
        for i, row in enumerate(rows, start=1)
    ]
    assert [tuple(row) for row in df.collect()] == expected


def test_row_numbers_survive_executor_loss_and_input_overwrite(
    spark, at_scale, tmp_path
):
    spark.range(1_000).write.parquet(str(tmp_path / "rows"))
    numbered_df = numbering.with_row_numbers(
        spark.read.parquet(str(tmp_path / "rows")), ["id"], "number"
    )
    spark.range(0).write.parquet(str(tmp_path / "rows"), mode="overwrite")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert collect_sorted_rows(numbered_df) == [(i, i + 1) for i in range(1_000)]


def test_slot_arrays_and_concatenated_entries_preserve_line_order(spark):
    rows = [
        (row_id * 9_973 - 1_000_000, key, day, value)
        for row_id, key, day, value in generate_skewed_rows(7)
    ]
    df = create_small_dataframe(spark, reversed(rows), SCHEMA)
    values_by_key = defaultdict(list)
    for _, key, _, value in rows:
        values_by_key[key].append(value)
    arrays_df = collect_slot_arrays(
        df, ["key"], ["id"], 5, entries=F.struct("value")
    ).select("key", "entries.value")
    assert dict(arrays_df.collect()) == {
        key: values[:5] for key, values in values_by_key.items()
    }
    concatenated_df = concat_ordered_entries(
        df, ["key"], "id", {"values": F.col("value").cast("string")}
    )
    expected = {
        key: ";".join("" if value is None else str(value) for value in values)
        for key, values in values_by_key.items()
    }
    assert dict(concatenated_df.collect()) == expected


def test_first_n_per_group_applies_limit_before_shuffle(spark):
    plan = get_physical_plan(
        first_n_per_group(
            create_small_dataframe(spark, generate_skewed_rows(8), SCHEMA),
            ["key"],
            ["id"],
            25,
        )
    )
    assert (
        plan.index("25, Partial")
        < plan.index("hashpartitioning")
        < plan.index("25, Final")
    )


def test_spells_merge_intervals_within_max_gap(spark):
    intervals = [
        ("a", 0, 50),
        ("a", 5, 6),
        ("a", 53, 53),
        ("a", 57, 60),
        ("a", 57, 60),
        ("b", 58, 59),
    ]
    df = create_small_dataframe(spark, intervals, "key string, first int, last int")
    spells = with_spells(df, "key", F.col("first"), F.col("last"), max_gap=3)
    assert [row[-1] for row in collect_sorted_rows(spells)] == [1, 1, 1, 2, 2, 1]


def test_connected_components_handles_long_chains_and_large_stars(spark, at_scale):
    nodes = [f"n{i:03d}" for i in random.Random(9).sample(range(400), 400)]
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:399]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges += [(ring[1], ring[0]), (nodes[399], nodes[399]), (nodes[399], None)]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        collect_sorted_rows(
            connected_components(
                create_small_dataframe(spark, edges, "a string, b string"), "a", "b"
            )
        ),
        expected,
    )


def test_hub_edges_stay_distributed_across_partitions_with_default_settings(spark):
    star = materialize(
        spark.range(1, 200_001, numPartitions=8).selectExpr("id AS node", "0L AS root")
    )
    rewired = components._small_star(components._large_star(star), star)
    partition_sizes = [
        count for _, count in rewired.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) <= 100_000


def test_pagerank_matches_closed_form_solution(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "d", 5), ("e", "a", 1)]
    transitions = np.array(
        [
            [0, 0.75, 0.25, 0, 0],
            [1, 0, 0, 0, 0],
            [0, 0, 0, 1, 0],
            [0.2] * 5,
            [1, 0, 0, 0, 0],
        ]
    )
    expected = np.linalg.solve(np.eye(5) - 0.85 * transitions.T, np.full(5, 0.15 / 5))
    df = create_small_dataframe(
        spark, edges, "source string, target string, weight bigint"
    )
    assert dict(collect_sorted_rows(pagerank(df))) == pytest.approx(
        dict(zip("abcde", expected)), abs=1e-12
    )
    assert pagerank(df.limit(0)).isEmpty()


def test_pagerank_splits_hub_edges(spark, at_scale):
    scores = dict(
        collect_sorted_rows(
            pagerank(
                spark.range(1, 100).selectExpr(
                    "0L AS source", "id AS target", "1 AS weight"
                )
            )
        )
    )
    assert len(scores) == 100 and scores[0] == pytest.approx(1 / 100.85, abs=1e-12)


@pytest.mark.parametrize("passes", [3, 50])
def test_rake_matches_iterative_proportional_fitting(spark, passes):
    cells = [
        ("a", 1, 4, 10),
        ("a", 2, 1, 30),
        ("b", 1, 0, 5),
        ("b", 2, 2, 0),
        ("c", 1, 3, 9),
    ]
    weights = [1.0] * len(cells)
    for margin in (0, 1) * passes:
        groups = [
            [i for i, other in enumerate(cells) if other[margin] == cell[margin]]
            for cell in cells
        ]
        factors = [
            sum(cells[i][3] for i in group)
            / sum(cells[i][2] * weights[i] for i in group)
            for group in groups
        ]
        weights = [weight * factor for weight, factor in zip(weights, factors)]
    df = create_small_dataframe(
        spark, cells, "site string, year int, rows bigint, target bigint"
    )
    expected = [(*cell[:2], weight) for cell, weight in zip(cells, weights)]
    assert_same_rows(collect_sorted_rows(rake(df, ["site", "year"], passes)), expected)


@pytest.mark.parametrize(
    "threshold, per_slice",
    [(Fraction(2, 5), 1000), (Fraction(2, 5), 3), (Fraction(1), 3)],
)
def test_jaccard_similarity_join_matches_brute_force(
    spark, at_scale, threshold, per_slice
):
    rng = random.Random(10)
    left, right = (
        [
            tuple(sorted(set(rng.choices("aaaabbcdefghij", k=size % 9))))
            for size in range(60)
        ]
        for _ in "lr"
    )
    similarities = {
        (a, b): Fraction(len({*a} & {*b}), len({*a, *b}))
        for a, b in product(left, right)
        if a and b
    }
    dfs = (
        create_small_dataframe(
            spark, ([items] for items in side), "items array<string>"
        )
        for side in (left, right)
    )
    actual = [
        (tuple(a), tuple(b), score)
        for a, b, score in jaccard_similarity_join(*dfs, threshold, per_slice).collect()
    ]
    assert_same_rows(
        actual,
        [
            (*pair, float(score))
            for pair, score in similarities.items()
            if score >= threshold
        ],
    )


def create_memberships_df(spark, groups):
    rows = [(f"g{i}", item) for i, items in enumerate(groups) for item in items]
    return create_small_dataframe(
        spark,
        [*rows, *rows[:50], (None, "i000"), ("g0", None)],
        "owner string, code string",
    )


@pytest.mark.parametrize("min_groups", [1, 5])
def test_frequent_pairs_match_brute_force_with_large_groups(
    spark, at_scale, min_groups
):
    rng = random.Random(11)
    items = [f"i{i:03d}" for i in range(192)]
    groups = [rng.sample(items, 128 + extra) for extra in range(7)]
    groups += [rng.sample(items[:20], rng.randint(1, 6)) for _ in range(150)]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(groups))
        for (a, b), n in pair_counts.items()
        if n >= min_groups
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_frequent_pairs(
                create_memberships_df(spark, groups), "owner", "code", min_groups
            )
        ),
        expected,
    )


@pytest.mark.parametrize("max_candidates", [100_000, 100])
def test_finds_frequent_itemsets_of_every_size(spark, max_candidates):
    rng = random.Random(12)
    groups = [
        sorted(set(rng.choices("aaaabbbccdefghijklmnop", k=rng.randint(1, 10))))
        for _ in range(300)
    ]
    counts = Counter(
        items
        for group in groups
        for size in range(1, 11)
        for items in combinations(group, size)
    )
    result = find_frequent_itemsets(
        create_memberships_df(spark, groups),
        "owner",
        "code",
        3,
        Fraction(3, 100),
        max_candidates,
    )
    expected = [
        (items, count, count / 300) for items, count in counts.items() if count >= 9
    ]
    assert_same_rows(
        [(tuple(items), *rest) for items, *rest in result.collect()], expected
    )
