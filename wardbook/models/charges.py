"""Regression analysis of the drivers of inpatient charges."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.dates import age_in_decades
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.encounters import ENCOUNTER_KEY, inpatient_stays
from wardbook.plans.patients import PATIENT_KEY, join_patients
from wardbook.sources.extracts import Source, open_extracts

# Relative tolerance below which a feature is treated as constant or collinear with the others.
_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares with an intercept, returning ``term``, ``coefficient``, ``rows`` and ``r_squared``.

    Means and covariances are aggregated in a single pass, and the coefficients are solved on the driver.
    The coefficients are null if there is no unique solution.
    """
    columns = [*feature_cols, label_col]
    moments_df = df.agg(
        F.count("*"),
        F.array(*(F.avg(name) for name in columns)),
        F.array(
            *(
                F.array(*(F.covar_pop(*sorted((a, b))) for b in columns))
                for a in columns
            )
        ),
    )
    row_count, means, covariance = moments_df.first()
    solution = (
        _solve_normal_equations(np.array(means), np.array(covariance))
        if row_count > len(feature_cols)
        else None
    )
    coefficients, r_squared = solution or ([None] * len(columns), None)
    rows = (
        (term, value, row_count, r_squared)
        for term, value in zip(["intercept", *feature_cols], coefficients)
    )
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "term string, coefficient double, rows bigint, r_squared double",
    )


def charge_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress the log cost of a stay on length of stay, procedure count and patient age."""
    tables = open_extracts(spark, source)
    stays = join_patients(
        inpatient_stays(tables.encounters, PATIENT_KEY).where(F.col("cost") > 0), tables
    )
    stays = stays.where(F.col("born") <= F.col("start_day"))
    features = {
        "log_los": F.log1p("los"),
        "log_procedures": F.log1p(F.coalesce("count", F.lit(0))),
        "age_decades": age_in_decades("born", "start_day"),
    }
    joined_df = stays.join(
        tables.procedure_lines.groupBy(ENCOUNTER_KEY).count(), ENCOUNTER_KEY, "left"
    )
    result_df = fit_least_squares(
        joined_df.withColumns({**features, "log_cost": F.ln("cost")}),
        "log_cost",
        list(features),
    )
    return result_df.withColumnRenamed("rows", "stays")


def _solve_normal_equations(
    means: np.ndarray, covariance: np.ndarray
) -> tuple[list[float], float | None] | None:
    stddevs = np.sqrt(np.abs(np.diag(covariance)))
    has_variance = stddevs > _TOLERANCE * np.abs(means)
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    if not has_variance[:-1].all():
        return None
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(stddevs[:-1], stddevs[:-1]))[0]
        < _TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(cov_xx, cov_xy)
    r_squared = (
        float(slopes @ cov_xy / covariance[-1, -1]) if has_variance[-1] else None
    )
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], r_squared
