"""Encounter deduplication, timestamp parsing, and derived date and charge columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.dates import (
    format_mdy,
    format_ymd,
    at_least_one_day,
    stay_days,
    weekday_code,
)
from wardbook.functions.parsing import utc_date, valid_amount
from wardbook.functions.text import cap_charge
from wardbook.operators.joins import join_dimension
from wardbook.plans.options import INPATIENT, InclusiveRange
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.times import time_in_years, time_as_text, time_as_timestamp

ENCOUNTER_KEY = "encounter_id"


def distinct_encounters(
    encounters: DataFrame,
    encounter_class: str | None = None,
    years: InclusiveRange | None = None,
) -> DataFrame:
    """Return deduplicated encounters filtered by class and discharge year. None disables a filter.

    Rows with the same encounter_id are duplicates, so an arbitrary one is kept.
    """
    filtered = typed_encounters(encounters, encounter_class, years)
    return with_stay_dates(filtered.dropDuplicates([ENCOUNTER_KEY]))


def filter_encounters(
    encounters: DataFrame, encounter_class: str | None, years: InclusiveRange | None
) -> DataFrame:
    """Filter encounters by exact class and discharge year range. None disables a filter."""
    if encounter_class is not None:
        encounters = encounters.where(F.col("encounter_class") == encounter_class)
    if years is not None:
        encounters = encounters.where(
            time_in_years(encounters, "stop_time", years.first, years.last)
        )
    return encounters


def typed_encounters(
    encounters: DataFrame,
    encounter_class: str | None = None,
    years: InclusiveRange | None = None,
) -> DataFrame:
    """Filter encounters and parse ``start``, ``stop`` and ``cost`` (null if invalid), keeping duplicates."""
    return filter_encounters(encounters, encounter_class, years).withColumns(
        {
            "start_text": time_as_text(encounters, "start_time"),
            "start": time_as_timestamp(encounters, "start_time"),
            "stop": time_as_timestamp(encounters, "stop_time"),
            "cost": valid_amount("total_claim_cost"),
        }
    )


def with_stay_dates(visits: DataFrame) -> DataFrame:
    """Add the UTC admission and discharge dates and the length of stay."""
    dated_visits = visits.withColumns(
        {"start_day": utc_date("start"), "stop_day": utc_date("stop")}
    )
    return dated_visits.withColumn("los", stay_days("start_day", "stop_day"))


def inpatient_stays(encounters: DataFrame, required_column: str) -> DataFrame:
    """Return inpatient encounters with valid timestamps, ``stop >= start`` and a non-null ``required_column``."""
    visits = distinct_encounters(
        encounters.where(F.col(required_column).isNotNull()), INPATIENT
    )
    return visits.where(F.col("stop") >= F.col("start"))


def join_encounter_dimension(
    visits: DataFrame,
    extracts: Extracts,
    dimension: DataFrame,
    join_key: str,
    how: str = "left",
) -> DataFrame:
    """Join encounters to a dimension table on ``join_key``, handling key skew."""
    return join_dimension(
        visits,
        dimension,
        join_key,
        how,
        spread_by=ENCOUNTER_KEY,
        key_source=extracts.encounters,
    )


def with_dates_and_charges(visits: DataFrame) -> DataFrame:
    """Add the date, length-of-stay and charge columns for both layouts."""
    charge = cap_charge(F.col("cost"))
    return visits.withColumns(
        {
            "admtdate": format_mdy("start_day"),
            "admission_date": format_ymd("start_day"),
            "admtday": weekday_code("start_day"),
            "admtmth": F.month("start_day"),
            "qtr_adm": F.quarter("start_day"),
            "admtyr": F.year("start_day"),
            "dschdate": format_mdy("stop_day"),
            "discharge_date": format_ymd("stop_day"),
            "mth_dsch": F.month("stop_day"),
            "qtr_dsch": F.quarter("stop_day"),
            "dsch_yr": F.year("stop_day"),
            "los_adj": at_least_one_day(F.col("los")),
            "charge": charge,
            "charge_adj": charge,
        }
    )


def encounter_dates_charges(
    spark: SparkSession, source: Source, encounter_class: str = INPATIENT
) -> DataFrame:
    """Return the date fields, length of stay and capped charge for each encounter of the given class.

    Columns derived from an invalid timestamp or amount are null.
    """
    visits = distinct_encounters(
        open_extracts(spark, source).encounters, encounter_class
    )
    admission_columns = ("admtdate", "admtday", "admtmth", "qtr_adm", "admtyr")
    discharge_columns = ("dschdate", "mth_dsch", "qtr_dsch", "dsch_yr")
    return with_dates_and_charges(visits).select(
        ENCOUNTER_KEY,
        *admission_columns,
        *discharge_columns,
        "los",
        "los_adj",
        "charge",
        "charge_adj",
    )
