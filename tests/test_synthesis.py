"""Synthetic discharges preserve marginal and pairwise distributions and match source rows only by chance."""

import math
import random
from collections import Counter
from itertools import combinations_with_replacement

from tests.support import (
    get_physical_plan,
    read_csv_folder,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from wardbook.definitions import load_definition
from wardbook.models.network import sample_rows, fit_network
from wardbook.models.synthesis import synthetic_discharges
from wardbook.operators.sizing import create_small_dataframe
from wardbook.sources.scratch import materialize


def bucketize_amounts(row):
    return *row[:10], *(
        amount if amount is None else max(amount, 0).bit_length() for amount in row[10:]
    )


def test_synthetic_data_preserves_distributions_without_copying_source(
    spark, data_dir, tmp_path
):
    input_dir = str(data_dir / "sf0.1")
    sampled_rows = collect_sorted_rows(
        synthetic_discharges(spark, input_dir, str(tmp_path))
    )
    _, source_rows = run_sql(load_definition("source_discharges"), input_dir)
    assert [row[0] for row in sampled_rows] == list(range(1, len(source_rows) + 1))
    for col_index in (10, 11):
        source_values = [
            row[col_index] for row in source_rows if row[col_index] is not None
        ]
        sampled_values = [
            row[col_index + 1] for row in sampled_rows if row[col_index + 1] is not None
        ]
        assert min(source_values) <= min(sampled_values) and max(sampled_values) <= max(
            source_values
        )

    real = [bucketize_amounts(row) for row in source_rows]
    synthetic = [bucketize_amounts(row[1:]) for row in sampled_rows]
    for i, j in combinations_with_replacement(range(12), 2):
        expected, actual = (
            Counter((row[i], row[j]) for row in rows) for rows in (real, synthetic)
        )
        tolerance = 3 + 0.02 * len(real) * (i != j)
        assert i != j or set(actual) <= set(expected)
        assert all(
            abs(actual[pair] - expected[pair])
            <= 5 * math.sqrt(expected[pair]) + tolerance
            for pair in expected | actual
        )
    real_counts = Counter(real)
    num_matches = sum(row in real_counts for row in synthetic)
    num_real_duplicates = sum(count for count in real_counts.values() if count > 1)
    assert num_matches <= num_real_duplicates + 0.05 * len(real)
    assert read_csv_folder(tmp_path / "synthetic" / "copies")[1] == [
        [str(num_matches), str(num_real_duplicates)]
    ]
    assert len(read_csv_folder(tmp_path / "synthetic" / "discharges")[1]) == len(real)


def test_network_samples_only_observed_combinations_and_is_deterministic_per_seed(
    spark,
):
    rng = random.Random(1)
    pairs = [rng.choices("xy", k=2) for _ in range(900)]
    rows = [(a, b, str(a == b == "x"), a + rng.choice("12")) for a, b in pairs]
    training_df = create_small_dataframe(
        spark, rows, "a string, b string, c string, d string"
    )
    model = materialize(fit_network(training_df, ["a", "b", "c"], details={"d": "a"}))
    sample, same_seed_sample, other_seed_sample = (
        collect_sorted_rows(sample_rows(model, 500, seed).select("row_no", *"abcd"))
        for seed in (0, 0, 1)
    )
    assert (
        sample == same_seed_sample != other_seed_sample
        and len(sample) == 500
        and {row[1:] for row in sample} == set(rows)
    )


def test_empty_input_returns_no_synthetic_discharges(spark, tmp_path):
    assert (
        collect_sorted_rows(synthetic_discharges(spark, write_tables(tmp_path))) == []
    )


def test_sampling_avoids_shuffle_unless_tables_exceed_broadcast_limit(
    spark, at_scale, monkeypatch
):
    training_df = create_small_dataframe(
        spark, [(str(i % 3), str(i % 6)) for i in range(600)], "a string, b string"
    )
    model = materialize(fit_network(training_df, ["a", "b"], details={}))
    broadcast_sample_df = sample_rows(model, 300)
    assert " Exchange" not in get_physical_plan(broadcast_sample_df)
    assert sample_rows(model, 200_000).rdd.getNumPartitions() >= 4
    monkeypatch.setattr("wardbook.models.network.MAX_BROADCAST_VALUES", 3)
    joined_sample_df = sample_rows(model, 300)
    assert " Exchange" in get_physical_plan(joined_sample_df) and collect_sorted_rows(
        joined_sample_df
    ) == collect_sorted_rows(broadcast_sample_df)
