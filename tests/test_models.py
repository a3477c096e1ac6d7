"""Tests for the models: held-out accuracy on the sample extracts and absence of data leakage."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    read_csv_folder,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from wardbook.definitions import load_definition, inline_dependencies
from wardbook.jobs import JOBS
from wardbook.models.charges import charge_regression, fit_least_squares
from wardbook.models.language import (
    PEER_GROUPS,
    language_imputation_model,
    stated_languages,
)
from wardbook.models.segments import patient_segments
from wardbook.models.stays import length_of_stay_model, readmission_risk_model
from wardbook.operators.sizing import create_small_dataframe
from wardbook.sources.extracts import open_extracts


def read_metrics(folder):
    return {
        name: float(value) for name, value in read_csv_folder(folder / "metrics")[1]
    }


def test_length_of_stay_model_beats_median_baseline(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.1")
    _, [(median,)] = run_sql(
        inline_dependencies(
            "-- uses: stays\nSELECT median(los) FROM stays WHERE year(stop) < 2022"
        ),
        folder,
    )
    _, actual, predicted = zip(
        *collect_sorted_rows(length_of_stay_model(spark, folder, str(tmp_path)))
    )
    error, baseline = (
        np.abs(np.log1p(estimate) - np.log1p(actual)).mean()
        for estimate in (predicted, median)
    )
    assert min(predicted) >= 0 and error <= 0.85 * baseline
    metrics = read_metrics(tmp_path / "length_of_stay")
    assert (metrics["model_error"], metrics["median_error"]) == pytest.approx(
        (error, baseline)
    )
    assert (
        len(PipelineModel.load(str(tmp_path / "length_of_stay" / "model")).stages) == 2
    )


def test_length_of_stay_model_does_not_leak_stop_time(spark, awkward):
    tables = open_extracts(spark, awkward)
    delayed_stop = F.when(
        F.col("start_time") >= "2022", "2030-01-01T00:00:00Z"
    ).otherwise(F.col("stop_time"))
    modified = {
        "patients": tables.patients,
        "encounters": tables.encounters.withColumn("stop_time", delayed_stop),
    }
    before, after = (
        dict(collect_sorted_rows(length_of_stay_model(spark, source).drop("los")))
        for source in (tables, modified)
    )
    assert before and before == pytest.approx(
        {key: after[key] for key in before}, rel=1e-4
    )


def test_readmission_risk_meets_auc_and_calibration_thresholds(
    spark, data_dir, tmp_path
):
    folder = str(data_dir / "sf0.1")
    encounter_ids, readmitted, risk = map(
        np.array,
        zip(*collect_sorted_rows(readmission_risk_model(spark, folder, str(tmp_path)))),
    )
    labels_sql = """-- uses: stays, readmissions_30_day
        SELECT encounter_id, readmitted FROM readmissions_30_day JOIN stays USING (encounter_id)
        WHERE stop_day BETWEEN DATE '2022-01-01' AND DATE '2023-11-30'
    """
    assert dict(zip(encounter_ids, readmitted)) == dict(
        run_sql(inline_dependencies(labels_sql), folder)[1]
    )
    auc = (np.sign(risk[readmitted, None] - risk[None, ~readmitted]).mean() + 1) / 2
    assert (
        auc >= 0.63
        and abs(risk.mean() - readmitted.mean()) <= 0.04
        and 0 <= risk.min() <= risk.max() <= 1
    )
    metrics = read_metrics(tmp_path / "readmission_risk")
    assert (metrics["area_under_curve"], metrics["mean_risk"]) == pytest.approx(
        (auc, risk.mean()), abs=0.005
    )


def test_readmission_risk_does_not_leak_future_encounters_or_deaths(spark, awkward):
    tables = open_extracts(spark, awkward)
    modified = {
        "patients": tables.patients.withColumn("death_date", F.lit("2022-01-01")),
        "encounters": tables.encounters.where(
            "(start_time LIKE '2023%' AND stop_time >= '2023') IS NOT TRUE"
        ),
    }
    stopped_in_2022 = {
        row.encounter_id
        for row in tables.encounters.where("stop_time LIKE '2022%'").collect()
    }
    before, after = (
        dict(
            collect_sorted_rows(
                readmission_risk_model(spark, source).drop("readmitted")
            )
        )
        for source in (tables, modified)
    )
    scored_ids = stopped_in_2022 & set(before)
    assert scored_ids and {key: after[key] for key in scored_ids} == pytest.approx(
        {key: before[key] for key in scored_ids}
    )


def test_charge_regression_matches_numpy_lstsq(spark, awkward, at_scale):
    stays = np.array(run_sql(load_definition("charge_terms"), awkward)[1], dtype=float)
    outcome = stays[:, 0]
    design_matrix = np.column_stack([np.ones(len(stays)), stays[:, 1:]])
    coefficients, (rss,), _, _ = np.linalg.lstsq(design_matrix, outcome)
    fit = charge_regression(spark, awkward).collect()
    assert [row.term for row in fit] == [
        "intercept",
        "log_los",
        "log_procedures",
        "age_decades",
    ]
    assert [row.coefficient for row in fit] == pytest.approx(coefficients)
    assert tuple(fit[0])[2:] == pytest.approx(
        (len(stays), 1 - rss / len(stays) / outcome.var())
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 2, 3), (2, 1, 5)],
        [(n, math.log(3), n * n) for n in range(50)],
        [(n, n / 3 + 1, n * n) for n in range(50)],
    ],
    ids=["no rows", "too few rows", "constant term", "dependent terms"],
)
def test_rank_deficient_fit_returns_null_coefficients(spark, rows):
    fit = fit_least_squares(
        create_small_dataframe(spark, rows, "a double, b double, y double"),
        "y",
        ["a", "b"],
    )
    assert collect_sorted_rows(fit) == [
        (term, None, len(rows), None) for term in ("a", "b", "intercept")
    ]


def test_language_imputation_beats_majority_class_baseline(spark, data_dir, tmp_path):
    patients = language_imputation_model(
        spark, data_dir / "sf0.01", str(tmp_path)
    ).collect()
    labeled = [row for row in patients if row.stated is not None]
    accuracy = sum(row.predicted == row.stated for row in labeled) / len(labeled)
    baseline = max(Counter(row.stated for row in labeled).values()) / len(labeled)
    assert accuracy >= baseline + 0.10
    assert read_metrics(tmp_path / "language_imputation") == pytest.approx(
        {"accuracy": accuracy, "most_common_accuracy": baseline}
    )


def test_language_imputation_is_leave_one_out(spark, awkward, awkward_rows, at_scale):
    observations = open_extracts(spark, awkward).observations
    assert_matches_sql(
        stated_languages(observations), load_definition("stated_languages"), awkward
    )
    stated = dict(run_sql(load_definition("stated_languages"), awkward)[1])
    expected = []
    for patient in awkward_rows["patients"]:
        others = [
            other
            for other in awkward_rows["patients"]
            if other is not patient and other["patient_id"] in stated
        ]
        groups = (
            (
                [
                    other
                    for other in others
                    if all(other[c] == patient[c] for c in cols)
                ],
                min_size,
            )
            for cols, min_size in PEER_GROUPS
        )
        votes = Counter(
            stated[peer["patient_id"]]
            for peer in next(
                peers for peers, min_size in groups if len(peers) >= min_size
            )
        )
        predicted = min(votes, key=lambda language: (-votes[language], language))
        expected.append(
            (patient["patient_id"], stated.get(patient["patient_id"]), predicted)
        )
    assert collect_sorted_rows(language_imputation_model(spark, awkward)) == sorted(
        expected
    )


def test_segments_are_compact_and_converged(spark, data_dir, tmp_path):
    patients = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(
                patient_segments(spark, data_dir / "sf0.01", str(tmp_path))
            )
        ],
        float,
    )
    log_features = np.log1p(patients[:, :4])
    labels = patients[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2
    sizes = {
        int(row[0]): int(row[1])
        for row in read_csv_folder(tmp_path / "patient_segments")[1]
    }
    assert sizes == Counter(labels) and len(sizes) == 5


def test_segment_utilization_matches_sql_definition(spark, awkward):
    assert_matches_sql(
        patient_segments(spark, awkward).drop("segment"),
        load_definition("care_use"),
        awkward,
    )


@pytest.mark.parametrize(
    "name",
    [
        "length_of_stay_model",
        "readmission_risk_model",
        "language_imputation_model",
        "patient_segments",
        "calibration_weights",
        "transfer_network_rank",
        "release_sample",
        "comorbidity_sets",
        "diagnosis_pairs",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).collect() == []
