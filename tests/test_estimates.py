"""Tests for sketch-based estimates and iterative algorithms, checked against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_folder,
    collect_sorted_rows,
    run_sql,
)
from wardbook.analytics.estimates import (
    approx_charge_quantiles,
    approx_distinct_patients,
    estimate_distinct_patients,
)
from wardbook.analytics.hospitals import transfer_network_rank, count_transfers
from wardbook.analytics.state_totals import calibration_weights, release_sample
from wardbook.definitions import load_definition, inline_dependencies
from wardbook.sources.extracts import open_extracts


@pytest.mark.parametrize("extracts", ["awkward", "sample"])
def test_distinct_patients_are_estimated_within_five_percent(
    spark, awkward, data_dir, tmp_path, extracts
):
    folder = awkward if extracts == "awkward" else str(data_dir / "sf0.1")
    _, visits = run_sql(
        inline_dependencies(
            "-- uses: visits\nSELECT organization_id, year(start), patient_id FROM visits"
        ),
        folder,
    )
    patients = defaultdict(set)
    for organization, year, patient in filter(all, visits):
        for key in (
            (organization, str(year)),
            (organization, "ALL"),
            ("ALL", str(year)),
            ("ALL", "ALL"),
        ):
            patients[key].add(patient)
    estimates = collect_sorted_rows(
        approx_distinct_patients(spark, folder, str(tmp_path))
    )
    reloaded_estimates = collect_sorted_rows(
        estimate_distinct_patients(
            spark.read.parquet(str(tmp_path / "patient_sketches"))
        )
    )
    assert (
        [row[:2] for row in estimates]
        == [row[:2] for row in reloaded_estimates]
        == sorted(patients)
    )
    for *key, estimate in estimates + reloaded_estimates:
        assert estimate == pytest.approx(len(patients[tuple(key)]), rel=0.05, abs=2)


def test_charge_quantiles_are_within_rank_error_tolerance(spark, at_scale):
    encounters_df = spark.range(200_000).selectExpr(
        "string(id div 2) AS encounter_id",
        "if(id div 2 % 1000 = 0, 'rare', 'common') AS encounter_class",
        "'2020-01-01T00:00:00Z' AS start_time",
        "if(id div 2 % 997 = 1, 'unknown', start_time) AS stop_time",
        "string(hash(id div 2) % 5000) AS total_claim_cost",
    )
    costs = defaultdict(list)
    for _, encounter_class, _, stop_time, cost in collect_sorted_rows(
        encounters_df.distinct()
    ):
        costs[encounter_class] += [float(cost)] * (stop_time != "unknown")
    estimates = collect_sorted_rows(
        approx_charge_quantiles(spark, {"encounters": encounters_df})
    )
    assert len(estimates) == 10
    for encounter_class, _, percentile, count, estimate in estimates:
        sorted_costs = sorted(costs[encounter_class])
        tolerance = count / 1000 + 1
        assert count == len(sorted_costs) and estimate in sorted_costs
        min_rank = bisect_left(sorted_costs, estimate) + 1
        max_rank = bisect_right(sorted_costs, estimate)
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_transfer_scores_converge_to_pagerank_fixed_point(spark, awkward, at_scale):
    assert_matches_sql(
        count_transfers(open_extracts(spark, awkward).encounters),
        load_definition("transfers"),
        awkward,
    )
    _, edges = run_sql(load_definition("transfers"), awkward)
    hospitals = {
        row.organization_id: row
        for row in transfer_network_rank(spark, awkward).collect()
    }
    teleport_score = (
        1 - 0.85 * sum(row.score for row in hospitals.values() if row.transfers_out)
    ) / len(hospitals)
    assert sum(row.score for row in hospitals.values()) == pytest.approx(1)
    for hospital_id, row in hospitals.items():
        in_edges = [
            (hospitals[source], weight)
            for source, target, weight in edges
            if target == hospital_id
        ]
        inbound_score = sum(
            sender.score * weight / sender.transfers_out for sender, weight in in_edges
        )
        assert row.transfers_in == sum(weight for _, weight in in_edges)
        assert row.transfers_out == sum(
            weight for source, _, weight in edges if source == hospital_id
        )
        assert row.score == pytest.approx(
            teleport_score + 0.85 * inbound_score, abs=1e-10
        )


def test_calibration_weights_match_row_level_raking(spark, awkward, either_plan):
    _, published_totals = run_sql(
        "SELECT * FROM published_totals WHERE discharges > 0", awkward
    )
    _, discharges = run_sql(load_definition("reportable_discharges"), awkward)
    targets = {row[:3]: row[3] for row in published_totals}
    stays = {row[0]: row[1:] for row in discharges if row[1:] in targets}
    observed_levels = [set(values) for values in zip(*stays.values())]
    targets = {
        cell: target
        for cell, target in targets.items()
        if all(map(set.__contains__, observed_levels, cell))
    }
    weights = dict.fromkeys(stays, 1.0)
    for margin in (0, 1, 2) * 50:
        target_sums, weight_sums = Counter(), Counter()
        for cell, target in targets.items():
            target_sums[cell[margin]] += target
        for key, cell in stays.items():
            weight_sums[cell[margin]] += weights[key]
        weights = {
            key: weights[key] * target_sums[cell[margin]] / weight_sums[cell[margin]]
            for key, cell in stays.items()
        }
    expected = [(key, *cell, weights[key]) for key, cell in stays.items()]
    assert_same_rows(collect_sorted_rows(calibration_weights(spark, awkward)), expected)


def test_release_sample_respects_stratum_quotas(spark, data_dir, tmp_path):
    candidates = release_sample(
        spark, data_dir / "sf0.01", str(tmp_path), size=200
    ).collect()
    stratum_sizes = Counter((row.facility_id, row.sex, row.quota) for row in candidates)
    sample_sizes = Counter(
        (row.facility_id, row.sex, row.quota) for row in candidates if row.selected
    )
    assert sample_sizes == {
        stratum: min(size, stratum[2]) for stratum, size in stratum_sizes.items()
    }
    assert 200 <= sum(quota for _, _, quota in stratum_sizes) < 200 + len(stratum_sizes)
    _, released_rows = read_csv_folder(tmp_path / "release_sample")
    assert sorted(row[0] for row in released_rows) == sorted(
        row.encounter_id for row in candidates if row.selected
    )
