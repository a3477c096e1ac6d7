"""Approximate aggregations from fixed-size sketches, for when exact results aren't worth the shuffle cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.plans.encounters import (
    distinct_encounters,
    typed_encounters,
    with_stay_dates,
)
from wardbook.plans.facilities import ORGANIZATION_KEY
from wardbook.plans.patients import PATIENT_KEY
from wardbook.sources.extracts import Source, open_extracts, write_table
from wardbook.sources.scratch import resolve_output_folder

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KiB.
SKETCH_PRECISION = 14

PERCENTILES = (25, 50, 75, 90, 99)
# The rank error of an estimate is at most the group size divided by this value.
QUANTILE_ACCURACY = 5_000


def patient_sketches(encounters: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of patient IDs per organization and year. Duplicate rows have no effect."""
    dated_encounters = with_stay_dates(
        typed_encounters(encounters.where(F.col(PATIENT_KEY).isNotNull()))
    )
    sketches = dated_encounters.groupBy(
        ORGANIZATION_KEY, F.year("start_day").cast("string").alias("start_year")
    ).agg(F.hll_sketch_agg(PATIENT_KEY, SKETCH_PRECISION).alias("sketch"))
    return sketches.dropna()


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per organization and year, with ``ALL`` totals, using only the sketches."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "patient_estimate"
    )
    return sketches.cube(ORGANIZATION_KEY, "start_year").agg(estimate).fillna("ALL")


def approx_distinct_patients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write patient sketches to ``output/patient_sketches`` and return their distinct count estimates."""
    sketches = patient_sketches(open_extracts(spark, source).encounters)
    return estimate_distinct_patients(
        write_table(
            sketches, f"{resolve_output_folder(spark, output)}/patient_sketches"
        )
    )


def approx_charge_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quartiles and upper percentiles of uncapped charges per encounter class and discharge year."""
    encounters = distinct_encounters(open_extracts(spark, source).encounters)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx(
        F.col("cost").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    group_quantiles = (
        encounters.dropna(subset=["encounter_class", "stop_day", "cost"])
        .groupBy("encounter_class", F.year("stop_day").alias("dsch_yr"))
        .agg(F.count("*").alias("encounter_count"), estimates.alias("estimates"))
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    )
    return group_quantiles.select(
        "*", exploded_percentiles.alias("percent_point", "cost_estimate")
    ).select(
        "encounter_class",
        "dsch_yr",
        "percent_point",
        "encounter_count",
        "cost_estimate",
    )
