"""Delivery metrics and analysis of long-acting postpartum contraception."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions import codes
from wardbook.functions.parsing import utc_date
from wardbook.operators.windows import with_as_of_measures, min_measure
from wardbook.plans.encounters import ENCOUNTER_KEY, distinct_encounters
from wardbook.plans.facilities import ORGANIZATION_KEY
from wardbook.plans.options import END_OF_RECORDS
from wardbook.plans.patients import PATIENT_KEY
from wardbook.plans.procedures import get_delivery_drgs
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.times import time_as_timestamp

# A contraceptive counts as postpartum within 60 days after delivery, and as immediate within 3 days.
POSTPARTUM_DAYS, IMMEDIATE_DAYS = 60, 3
DAYS_PER_MONTH = 30


def cesarean_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return delivery counts by type and the cesarean rate per hospital and year, with the statewide rate."""
    delivery_types = {
        "cesarean": codes.CESAREAN,
        "episiotomy": codes.EPISIOTOMY,
        "other_births": codes.BIRTH,
    }
    count_aggs = [
        F.count_if(F.col("msdrg") == codes.DELIVERY_GROUPS[code]).alias(name)
        for name, code in delivery_types.items()
    ]
    year_window = Window.partitionBy("admtyr")
    return (
        _get_delivery_encounters(
            open_extracts(spark, source), required=ORGANIZATION_KEY
        )
        .groupBy(ORGANIZATION_KEY, F.year("start_day").alias("admtyr"))
        .agg(F.count("*").alias("deliveries"), *count_aggs)
        .withColumn("cesarean_rate", F.col("cesarean") / F.col("deliveries"))
        .withColumn(
            "state_rate",
            F.sum("cesarean").over(year_window) / F.sum("deliveries").over(year_window),
        )
    )


def postpartum_contraception(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivery with the patient's first IUD or implant insertion within 60 days, if any."""
    tables = open_extracts(spark, source)
    deliveries = _get_delivery_encounters(tables, required=PATIENT_KEY).select(
        ENCOUNTER_KEY, PATIENT_KEY, F.col("start_day").alias("delivery_date")
    )
    deliveries = with_as_of_measures(
        deliveries,
        _get_dated_procedure_lines(tables.procedure_lines, codes.CONTRACEPTIVE_DEVICES),
        [PATIENT_KEY],
        day=F.col("delivery_date"),
        measures={
            "fitting": min_measure(F.struct("at", "line_no", "event_day", "code"))
        },
        looking_ahead=True,
        key_source=tables.encounters.select(PATIENT_KEY).union(
            tables.procedure_lines.select(PATIENT_KEY)
        ),
    )
    days_to_insertion = F.datediff("fitting.event_day", "delivery_date")
    is_postpartum = days_to_insertion <= POSTPARTUM_DAYS
    return deliveries.withColumns(
        {
            "device": F.when(
                is_postpartum, codes.recode("fitting.code", codes.CONTRACEPTIVE_DEVICES)
            ),
            "days_after": F.when(is_postpartum, days_to_insertion),
            "timing": F.when(days_to_insertion <= IMMEDIATE_DAYS, "immediate")
            .when(is_postpartum, "later")
            .otherwise("none"),
        }
    ).drop("fitting")


def birth_spacing_survival(
    spark: SparkSession, source: Source, until: date = END_OF_RECORDS
) -> DataFrame:
    """Compute Kaplan-Meier curves of months to the next delivery, with and without postpartum contraception.

    A delivery with no subsequent delivery is censored at ``until``. Each patient's history is aggregated to
    one row per day before it is sorted.
    """
    procedure_lines = open_extracts(spark, source).procedure_lines
    deliveries = (
        _get_dated_procedure_lines(
            procedure_lines.where(F.col(ENCOUNTER_KEY).isNotNull()),
            codes.DELIVERY_GROUPS,
        )
        .groupBy(PATIENT_KEY, ENCOUNTER_KEY)
        .agg(F.min("event_day").alias("day"))
        .select(PATIENT_KEY, "day", F.lit(True).alias("is_birth"))
    )
    insertions = _get_dated_procedure_lines(
        procedure_lines, codes.CONTRACEPTIVE_DEVICES
    ).select(PATIENT_KEY, "event_day", F.lit(False))
    daily_events = (
        deliveries.union(insertions)
        .where(F.col("day") <= F.lit(until))
        .groupBy(PATIENT_KEY, "day")
        .agg(
            F.bool_or("is_birth").alias("delivered"),
            F.bool_or(~F.col("is_birth")).alias("fitted"),
        )
    )
    latest_first_window = Window.partitionBy(PATIENT_KEY).orderBy(F.desc("day"))
    next_delivery = F.expr("min(if(delivered, day, NULL))").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_insertion = F.expr("min(if(fitted, day, NULL))").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    delivery_outcomes = daily_events.withColumns(
        {"next_birth": next_delivery, "next_fitting": next_insertion}
    ).where("delivered")

    has_contraception = F.coalesce(
        F.datediff("next_fitting", "day") <= POSTPARTUM_DAYS, F.lit(False)
    )
    follow_up_months = F.floor(
        F.datediff(F.coalesce("next_birth", F.lit(until)), "day") / DAYS_PER_MONTH
    ).cast("int")
    life_table = delivery_outcomes.groupBy(
        has_contraception.alias("contraception"), follow_up_months.alias("month_no")
    ).agg(
        F.count("next_birth").alias("events"),
        F.count_if(F.col("next_birth").isNull()).alias("censored"),
    )
    cohort_window = Window.partitionBy("contraception")
    life_table = life_table.withColumn(
        "at_risk",
        F.expr("sum(events + censored)").over(
            cohort_window.orderBy(F.desc("month_no"))
        ),
    )
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(
        cohort_window.orderBy("month_no")
    )
    return life_table.select(
        "contraception",
        "month_no",
        "at_risk",
        "events",
        "censored",
        survival.alias("survival"),
    )


def _get_delivery_encounters(tables: Extracts, required: str) -> DataFrame:
    encounters = distinct_encounters(
        tables.encounters.where(F.col(required).isNotNull())
    )
    return encounters.where(F.col("start").isNotNull()).join(
        get_delivery_drgs(tables.procedure_lines), ENCOUNTER_KEY
    )


def _get_dated_procedure_lines(
    procedure_lines: DataFrame, procedure_codes: Iterable[str]
) -> DataFrame:
    matching_lines = procedure_lines.where(
        F.col("code").isin(*procedure_codes) & F.col(PATIENT_KEY).isNotNull()
    )
    timestamped_lines = matching_lines.withColumn(
        "at", time_as_timestamp(matching_lines, "start_time")
    ).where(F.col("at").isNotNull())
    return timestamped_lines.withColumn("event_day", utc_date("at"))
