"""Hospital utilization metrics: readmissions, care episodes, census, length of stay and emergency visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.parsing import SECONDS_PER_HOUR, total_amount
from wardbook.functions.text import cap_charge
from wardbook.operators.intervals import with_spells
from wardbook.operators.windows import with_as_of_measures, min_measure
from wardbook.plans.abstracts import select_abstract_visits, build_diagnosis_rows
from wardbook.plans.encounters import (
    ENCOUNTER_KEY,
    distinct_encounters,
    inpatient_stays,
)
from wardbook.plans.facilities import ORGANIZATION_KEY
from wardbook.plans.options import EMERGENCY, AbstractOptions
from wardbook.plans.patients import PATIENT_KEY
from wardbook.plans.selection import prefilter_tables
from wardbook.sources.extracts import Source, open_extracts

READMISSION_DAYS = 30


def get_stays_with_next_admission(encounters: DataFrame) -> DataFrame:
    """Return each inpatient stay with the patient's first admission after its discharge date.

    Requiring a later date skips transfers and overlapping stays.
    """
    time_columns = ("start", "start_day", "stop_day")
    stays = inpatient_stays(encounters, PATIENT_KEY).select(
        ENCOUNTER_KEY, PATIENT_KEY, ORGANIZATION_KEY, *time_columns
    )
    stays_with_next = with_as_of_measures(
        stays,
        stays.withColumn("event_day", F.col("start_day")),
        [PATIENT_KEY],
        day=F.date_add("stop_day", 1),
        measures={
            "next": min_measure(
                F.struct("start", ENCOUNTER_KEY, "start_day", ORGANIZATION_KEY)
            )
        },
        looking_ahead=True,
        key_source=encounters,
    )
    days_to_next = F.datediff("next.start_day", "stop_day")
    return stays_with_next.withColumns(
        {
            "next_encounter_id": F.col("next")[ENCOUNTER_KEY],
            "days_to_next": days_to_next,
            "readmitted": F.coalesce(days_to_next <= READMISSION_DAYS, F.lit(False)),
            "same_hospital": F.col("next")[ORGANIZATION_KEY] == F.col(ORGANIZATION_KEY),
        }
    ).drop("next")


def readmissions_30_day(spark: SparkSession, source: Source) -> DataFrame:
    """Find each inpatient stay's next admission at any hospital and flag readmissions within 30 days."""
    stays = get_stays_with_next_admission(open_extracts(spark, source).encounters)
    return stays.select(
        ENCOUNTER_KEY,
        "next_encounter_id",
        "days_to_next",
        "readmitted",
        "same_hospital",
    )


def care_episodes(
    spark: SparkSession, source: Source, max_gap_hours: int = 24
) -> DataFrame:
    """Merge each patient's inpatient stays into episodes if they overlap or are at most ``max_gap_hours`` apart."""
    max_gap_secs = max_gap_hours * SECONDS_PER_HOUR
    stays = inpatient_stays(open_extracts(spark, source).encounters, PATIENT_KEY)
    buckets = stays.groupBy(
        PATIENT_KEY,
        ORGANIZATION_KEY,
        F.floor(F.unix_seconds("start") / (max_gap_secs + 1)),
    ).agg(
        F.min(F.struct("start", ENCOUNTER_KEY)).alias("opening"),
        F.max("stop").alias("stop"),
        F.count("*").alias("stays"),
        F.sum("cost").alias("cost"),
    )
    buckets = with_spells(
        buckets,
        PATIENT_KEY,
        F.unix_seconds("opening.start"),
        F.unix_seconds("stop"),
        max_gap_secs,
    )
    return buckets.groupBy(PATIENT_KEY, F.col("spell").alias("episode_no")).agg(
        F.min("opening")[ENCOUNTER_KEY].alias("first_encounter_id"),
        F.min("opening")["start"].alias("episode_start"),
        F.max("stop").alias("episode_stop"),
        F.sum("stays").alias("stays"),
        F.count_distinct(ORGANIZATION_KEY).alias("hospital_count"),
        total_amount("cost").alias("total_cost"),
    )


def daily_census(spark: SparkSession, source: Source) -> DataFrame:
    """Compute admissions, discharges, midnight census and its 7-day moving average per hospital and day.

    Stays are aggregated to daily counts first and days without activity are filled in afterwards, so a
    long stay costs no more to process than a short one and each window partition has one row per day.
    """
    stays = inpatient_stays(open_extracts(spark, source).encounters, ORGANIZATION_KEY)
    daily_counts = (
        stays.selectExpr(
            ORGANIZATION_KEY,
            "stack(2, start_day, 1, 0, stop_day, 0, 1) AS (day, came, left)",
        )
        .groupBy(ORGANIZATION_KEY, "day")
        .agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
    )
    hospital_window = Window.partitionBy(ORGANIZATION_KEY).orderBy("day")
    running_census = daily_counts.withColumns(
        {
            "census": F.sum(F.col("came") - F.col("left")).over(hospital_window),
            "quiet_until": F.coalesce(
                F.date_sub(F.lead("day").over(hospital_window), 1), "day"
            ),
        }
    )
    has_activity = F.col("census_date") == F.col("day")
    rolling_7d_window = (
        Window.partitionBy(ORGANIZATION_KEY).orderBy("census_date").rowsBetween(-6, 0)
    )
    return running_census.withColumn(
        "census_date", F.explode(F.sequence("day", "quiet_until"))
    ).select(
        ORGANIZATION_KEY,
        "census_date",
        F.when(has_activity, F.col("came")).otherwise(0).alias("admissions"),
        F.when(has_activity, F.col("left")).otherwise(0).alias("discharges"),
        "census",
        F.avg("census").over(rolling_7d_window).alias("census_7d"),
    )


def length_of_stay_by_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact mean, median, p90 and maximum length of stay, and total charges, per principal diagnosis.

    An encounter billed under several coverages counts once, under the first. Percentiles are computed
    from a histogram of whole days, which stays small even for very common diagnoses.
    """
    options = AbstractOptions(first_coverage_only=True)
    tables = prefilter_tables(open_extracts(spark, source), options)
    diagnosis_rows = build_diagnosis_rows(
        select_abstract_visits(tables, options), tables, options, slots=1
    )
    window = Window.partitionBy("diag_p")
    histogram = (
        diagnosis_rows.where(F.col("los") >= 0)
        .groupBy("diag_p", "los")
        .agg(
            F.count("*").alias("count"),
            F.sum(cap_charge(F.col("cost"))).alias("charge"),
        )
        .withColumns(
            {
                "so_far": F.sum("count").over(window.orderBy("los")),
                "all": F.sum("count").over(window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("all") * percent, F.col("los"))
        )

    return histogram.groupBy("diag_p").agg(
        F.sum("count").alias("stays"),
        (F.sum(F.col("los") * F.col("count")) / F.sum("count")).alias("mean_los"),
        percentile(50).alias("median_los"),
        percentile(90).alias("p90_los"),
        F.max("los").alias("max_los"),
        F.sum("charge").alias("total_charge"),
    )


def frequent_emergency_users(
    spark: SparkSession, source: Source, min_visits: int = 4, span_days: int = 365
) -> DataFrame:
    """Find patients with at least ``min_visits`` emergency visits within ``span_days``, and their peak period.

    Visits are pre-aggregated by day, so each patient's window partition has at most one row per day.
    """
    visits = distinct_encounters(open_extracts(spark, source).encounters, EMERGENCY)
    daily_visits = (
        visits.dropna(subset=[PATIENT_KEY, "start_day"])
        .groupBy(PATIENT_KEY, "start_day")
        .agg(
            F.count("*").alias("visits"),
            F.collect_set(ORGANIZATION_KEY).alias("hospitals"),
        )
    )
    window = Window.partitionBy(PATIENT_KEY)
    day = F.unix_date("start_day")
    spans = daily_visits.withColumn(
        "in_span",
        F.sum("visits").over(window.orderBy(day).rangeBetween(1 - span_days, 0)),
    )
    peaks = spans.withColumns(
        {
            "peak_visits": F.max("in_span").over(window),
            "peak_end": F.max_by("start_day", F.struct("in_span", -day)).over(window),
            "total_visits": F.sum("visits").over(window),
        }
    )
    in_peak_period = F.datediff("peak_end", "start_day").between(0, span_days - 1)
    return (
        peaks.where((F.col("peak_visits") >= min_visits) & in_peak_period)
        .withColumn("hospital", F.explode_outer("hospitals"))
        .groupBy(PATIENT_KEY, "peak_visits", "peak_end", "total_visits")
        .agg(F.count_distinct("hospital").alias("peak_hospitals"))
        .select(
            PATIENT_KEY, "peak_visits", "peak_end", "peak_hospitals", "total_visits"
        )
    )
