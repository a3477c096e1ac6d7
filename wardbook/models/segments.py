"""Segment patients by healthcare utilization and cost."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.parsing import total_amount
from wardbook.plans.encounters import distinct_encounters
from wardbook.plans.options import EMERGENCY, INPATIENT
from wardbook.plans.patients import PATIENT_KEY
from wardbook.sources.delimited import write_csv
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.scratch import materialize_with_metrics, resolve_output_folder

UTILIZATION_MEASURES = (
    "inpatient_count",
    "emergency_count",
    "other_count",
    "total_cost",
)
_MIN_STDDEV = 1e-9


def care_use(tables: Extracts) -> DataFrame:
    """Compute ``UTILIZATION_MEASURES`` for each known patient with an encounter. Refunds are excluded from the cost."""
    inpatient_count, emergency_count = (
        F.count_if(F.col("encounter_class") == kind) for kind in (INPATIENT, EMERGENCY)
    )
    utilization_df = (
        distinct_encounters(tables.encounters)
        .groupBy(PATIENT_KEY)
        .agg(
            inpatient_count.alias("inpatient_count"),
            emergency_count.alias("emergency_count"),
            (F.count("*") - inpatient_count - emergency_count).alias("other_count"),
            total_amount(F.when(F.col("cost") > 0, F.col("cost"))).alias("total_cost"),
        )
    )
    return utilization_df.join(tables.patients, PATIENT_KEY, "left_semi")


def patient_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return each patient's utilization and ``segment``, assigned by k-means on the standardized log measures.

    The size and the means of each segment are written to ``output/patient_segments``.
    """
    log_measures = [F.log1p(name) for name in UTILIZATION_MEASURES]
    utilization_df, stats = materialize_with_metrics(
        care_use(open_extracts(spark, source)),
        patients=F.count("*"),
        means=F.array(*map(F.avg, log_measures)),
        spreads=F.array(*map(F.stddev_pop, log_measures)),
    )
    segmented_df = utilization_df.withColumn("segment", F.lit(0))
    if stats["patients"]:
        scaled_measures = map(
            _standardize, log_measures, stats["means"], stats["spreads"]
        )
        features_df = utilization_df.withColumn(
            "features", array_to_vector(F.array(*scaled_measures))
        )
        model = KMeans(
            k=segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ).fit(features_df)
        segmented_df = model.transform(features_df).drop("features")
    mean_exprs = (F.avg(name).alias(f"mean_{name}") for name in UTILIZATION_MEASURES)
    summary_df = segmented_df.groupBy("segment").agg(
        F.count("*").alias("patients"), *mean_exprs
    )
    write_csv(summary_df, f"{resolve_output_folder(spark, output)}/patient_segments")
    return segmented_df


def _standardize(value: Column, mean: float, spread: float) -> Column:
    return (value - mean) / spread if spread > _MIN_STDDEV else F.lit(0.0)
