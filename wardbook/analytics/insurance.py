"""Insurance metrics: payer mix, eligibility at admission and continuous enrollment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.parsing import total_amount
from wardbook.operators.intervals import with_spells
from wardbook.operators.windows import with_as_of_measures, max_measure, total
from wardbook.plans.coverages import coverage_periods
from wardbook.plans.encounters import (
    ENCOUNTER_KEY,
    distinct_encounters,
    with_dates_and_charges,
)
from wardbook.plans.options import END_OF_RECORDS, INPATIENT
from wardbook.plans.patients import PATIENT_KEY
from wardbook.plans.payers import PAYER_KEY, join_payers
from wardbook.sources.extracts import Source, open_extracts


def payer_mix_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payer category's share of quarterly inpatient discharges and its share a year earlier."""
    tables = open_extracts(spark, source)
    encounters = distinct_encounters(tables.encounters, INPATIENT).where(
        F.col("stop").isNotNull()
    )
    quarter_window = Window.partitionBy("dsch_yr", "qtr_dsch")
    prior_year_window = (
        Window.partitionBy("qtr_dsch", "category")
        .orderBy("dsch_yr")
        .rangeBetween(-1, -1)
    )
    return (
        with_dates_and_charges(join_payers(encounters, tables))
        .groupBy(
            "dsch_yr",
            "qtr_dsch",
            F.coalesce("pay_cat_plain", F.lit("UNKNOWN")).alias("category"),
        )
        .agg(F.count("*").alias("discharges"), total_amount("cost").alias("total_cost"))
        .withColumn(
            "quarter_share",
            F.col("discharges") / F.sum("discharges").over(quarter_window),
        )
        .withColumn("prior_year_share", F.max("quarter_share").over(prior_year_window))
    )


def coverage_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each encounter's patient was covered on the admission date, by any payer and by the billed one.

    For an uninsured patient, ``lapse_days`` is the number of days since their last coverage period ended.
    Active periods are a running sum of start and end events, which avoids joining them to every encounter.
    """
    tables = open_extracts(spark, source)
    coverage_events = coverage_periods(tables.coverages).selectExpr(
        PATIENT_KEY,
        PAYER_KEY,
        "stack(2, first_day, 1, date(NULL), date_add(last_day, 1), -1, last_day) AS (event_day, change, ended)",
    )
    key_source = tables.encounters.select(PATIENT_KEY, PAYER_KEY).union(
        tables.coverages.select(PATIENT_KEY, PAYER_KEY)
    )
    encounters = distinct_encounters(tables.encounters).select(
        ENCOUNTER_KEY, PATIENT_KEY, PAYER_KEY, "start_day"
    )
    encounters = encounters.dropna(subset=[PATIENT_KEY, "start_day"])
    admission_date = F.col("start_day")
    any_payer_measures = {
        "periods": total("change"),
        "last_ended": max_measure("ended"),
    }
    encounters = with_as_of_measures(
        encounters,
        coverage_events,
        [PATIENT_KEY],
        admission_date,
        any_payer_measures,
        key_source=key_source,
    )
    encounters = with_as_of_measures(
        encounters,
        coverage_events,
        [PATIENT_KEY, PAYER_KEY],
        admission_date,
        {"billed": total("change")},
        key_source=key_source,
    )
    return encounters.fillna({"periods": 0, "billed": 0}).select(
        ENCOUNTER_KEY,
        F.col("periods").alias("active_periods"),
        (F.col("billed") > 0).alias("payer_match"),
        F.when(F.col("periods") == 0, F.datediff(admission_date, "last_ended")).alias(
            "lapse_days"
        ),
    )


def continuous_enrollment(
    spark: SparkSession,
    source: Source,
    max_uncovered_days: int = 45,
    until: date = END_OF_RECORDS,
) -> DataFrame:
    """Merge each patient's coverage periods across all payers into enrollment spells, allowing short gaps.

    Periods that are open-ended or end after ``until`` are truncated to that date.
    """
    periods = coverage_periods(open_extracts(spark, source).coverages).where(
        F.col("first_day") <= F.lit(until)
    )
    periods_by_start = periods.groupBy(PATIENT_KEY, "first_day").agg(
        F.max(F.least("last_day", F.lit(until))).alias("last_day"),
        F.count("*").alias("periods"),
    )
    first_day = F.unix_date("first_day")
    last_day = F.unix_date("last_day")
    newly_covered_days = F.greatest(
        last_day - F.greatest(first_day - 1, "reach"), F.lit(0)
    )
    return (
        with_spells(
            periods_by_start,
            PATIENT_KEY,
            first_day,
            last_day,
            max_gap=max_uncovered_days + 1,
        )
        .groupBy(PATIENT_KEY, "spell")
        .agg(
            F.min("first_day").alias("spell_start"),
            F.max("last_day").alias("spell_end"),
            F.sum(newly_covered_days).cast("int").alias("covered_days"),
            F.sum("periods").alias("period_count"),
        )
        .drop("spell")
    )
