"""Utilization measures updated incrementally from the encounter feed: monthly discharges and emergency returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.codes import sex_code
from wardbook.functions.parsing import MONEY_TYPE, SECONDS_PER_HOUR, total_amount
from wardbook.operators.joins import join_dimension
from wardbook.plans.encounters import ENCOUNTER_KEY, typed_encounters, with_stay_dates
from wardbook.plans.facilities import ORGANIZATION_KEY
from wardbook.plans.options import EMERGENCY, INPATIENT
from wardbook.plans.patients import PATIENT_KEY
from wardbook.sources.stored_table import StoredTable
from wardbook.streaming.feeds import cached, deduplicate_stream, start, start_upserts
from wardbook.streaming.runs import run_changes

RETURN_WINDOW_SECONDS = 72 * SECONDS_PER_HOUR


def monthly_discharges_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of inpatient discharge counts and total cost by hospital, month and sex."""
    schema = f"organization_id string, month_start date, sex string, discharges bigint, total_cost {MONEY_TYPE}"
    return StoredTable(spark, path, schema, [ORGANIZATION_KEY, "month_start", "sex"])


def start_monthly_discharges(
    encounters: DataFrame, patients: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Add each new inpatient discharge in the stream to the ``monthly_discharges_table`` at ``path``.

    Patients are joined per micro-batch so that a skewed patient key can be spread across tasks.
    """
    table = monthly_discharges_table(encounters.sparkSession, path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            increments_df = join_dimension(
                cached_df,
                patients.select(PATIENT_KEY, "gender"),
                PATIENT_KEY,
                spread_by=ENCOUNTER_KEY,
            ).select(
                ORGANIZATION_KEY,
                F.trunc("stop_day", "month"),
                sex_code("gender"),
                F.lit(1),
                "cost",
                F.lit(True),
            )
            totals_df = (
                table.read_matching(cached_df, before=batch_id)
                .withColumn("is_new", F.lit(False))
                .union(increments_df)
                .groupBy(*table.keys)
                .agg(
                    F.sum("discharges").alias("discharges"),
                    total_amount("total_cost").alias("total_cost"),
                    F.bool_or("is_new").alias("is_new"),
                )
            )
            table.upsert(totals_df.where("is_new"), version=batch_id)

    stays_df = with_stay_dates(typed_encounters(encounters, INPATIENT)).dropna(
        subset=[ORGANIZATION_KEY, "stop_day"]
    )
    discharges_df = stays_df.select(
        ENCOUNTER_KEY, PATIENT_KEY, ORGANIZATION_KEY, "stop_day", "cost"
    )
    return start(
        deduplicate_stream(discharges_df, ENCOUNTER_KEY), upsert_batch, path, interval
    )


def emergency_runs_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of each patient's runs of emergency visits less than 72 hours apart, including single visits."""
    schema = "patient_id string, first_start timestamp_ltz, last_start timestamp_ltz, visits bigint"
    return StoredTable(spark, path, schema, [PATIENT_KEY, "first_start"])


def emergency_returns(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored runs that have at least one return visit."""
    return emergency_runs_table(spark, path).read().where(F.col("visits") > 1)


def start_emergency_returns(
    encounters: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each new emergency visit in the stream into the ``emergency_runs_table`` at ``path``."""
    visits_df = (
        typed_encounters(encounters, EMERGENCY)
        .select(ENCOUNTER_KEY, PATIENT_KEY, "start")
        .dropna()
    )
    changes_df = run_changes(
        deduplicate_stream(visits_df, ENCOUNTER_KEY),
        PATIENT_KEY,
        "start",
        RETURN_WINDOW_SECONDS,
    )
    renamed_df = changes_df.withColumnsRenamed(
        {"first": "first_start", "last": "last_start", "events": "visits"}
    )
    return start_upserts(
        renamed_df, emergency_runs_table(encounters.sparkSession, path), interval
    )
