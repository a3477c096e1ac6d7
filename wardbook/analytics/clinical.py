"""Risk adjustment inputs: admission vital signs and co-occurring diagnoses."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.parsing import SECONDS_PER_DAY, valid_amount
from wardbook.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from wardbook.operators.joins import join_dimension
from wardbook.plans.encounters import ENCOUNTER_KEY, distinct_encounters
from wardbook.plans.options import INPATIENT
from wardbook.plans.patients import PATIENT_KEY
from wardbook.sources.extracts import Source, open_extracts
from wardbook.sources.times import time_as_timestamp

VITAL_SIGNS = {
    "pulse": "Pulse",
    "systolic": "Systolic pressure",
    "breathing": "Breathing rate",
    "temperature": "Temperature",
}


def admission_vitals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vital sign's first reading and the total reading count in an inpatient stay's first 24 hours.

    Timestamp ties are broken by the lowest value. Exact duplicates are counted once.
    """
    tables = open_extracts(spark, source)
    stays = (
        distinct_encounters(tables.encounters, INPATIENT)
        .select(ENCOUNTER_KEY, "start")
        .dropna()
    )
    vital_observations = tables.observations.where(
        F.col("description").isin(*VITAL_SIGNS.values())
    ).select(
        ENCOUNTER_KEY,
        "description",
        "obs_value",
        time_as_timestamp(tables.observations, "obs_time").alias("at"),
    )
    seconds_since_admission = F.unix_seconds("at") - F.unix_seconds("start")
    readings = (
        join_dimension(
            vital_observations.distinct(),
            stays,
            ENCOUNTER_KEY,
            "inner",
            spread_by="at",
            key_source=vital_observations,
        )
        .withColumn("value", valid_amount("obs_value").cast("double"))
        .where(
            seconds_since_admission.between(0, SECONDS_PER_DAY)
            & F.col("value").isNotNull()
        )
    )
    first_reading_aggs = [
        F.min(F.when(F.col("description") == description, F.struct("at", "value")))[
            "value"
        ].alias(name)
        for name, description in VITAL_SIGNS.items()
    ]
    vitals = readings.groupBy(ENCOUNTER_KEY).agg(
        *first_reading_aggs, F.count("*").alias("readings")
    )
    return (
        stays.drop("start").join(vitals, ENCOUNTER_KEY, "left").fillna({"readings": 0})
    )


def diagnosis_pairs(
    spark: SparkSession, source: Source, min_encounters: int = 5
) -> DataFrame:
    """Return pairs of diagnoses billed together in at least ``min_encounters`` encounters.

    ``lift`` is the ratio of observed co-occurrence to that expected if the two were independent.
    """
    pairs = find_frequent_pairs(
        open_extracts(spark, source).claim_lines,
        ENCOUNTER_KEY,
        "diagnosis_code",
        min_encounters,
    )
    lift_sql = "double(together) * groups / (double(count_a) * count_b) AS lift"
    return pairs.selectExpr(
        "item_a AS code_a",
        "item_b AS code_b",
        "together",
        "count_a",
        "count_b",
        lift_sql,
    )


def comorbidity_sets(
    spark: SparkSession,
    source: Source,
    min_patients: int = 10,
    min_share: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Return frequent diagnosis itemsets of any size, mined from each patient's full claim history."""
    claim_lines = open_extracts(spark, source).claim_lines
    return find_frequent_itemsets(
        claim_lines, PATIENT_KEY, "diagnosis_code", min_patients, min_share
    ).select(
        F.array_join("items", ";").alias("codes"),
        F.size("items").alias("code_count"),
        F.col("together").alias("patient_count"),
        "support",
    )
