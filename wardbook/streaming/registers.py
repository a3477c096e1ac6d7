"""Registers updated incrementally from the clinical feeds: principal diagnoses, deliveries and languages.

Each is a streaming aggregation whose result is independent of arrival order. Rows are partially
aggregated within each task before they reach the state store, which limits skew from hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.codes import delivery_group, is_delivery
from wardbook.plans.diagnoses import ABSTRACT_KEY, mapped_diagnoses
from wardbook.plans.encounters import ENCOUNTER_KEY, typed_encounters, with_stay_dates
from wardbook.plans.facilities import ORGANIZATION_KEY
from wardbook.plans.languages import language_answers
from wardbook.plans.patients import PATIENT_KEY
from wardbook.sources.stored_table import StoredTable
from wardbook.streaming.feeds import start_upserts


def principal_diagnosis_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of the first mapped claim line and the mapped line count per encounter and coverage."""
    schema = "encounter_id string, coverage_id string, line_no bigint, diag_p string, poa_p string, mapped_lines bigint"
    return StoredTable(spark, path, schema, ABSTRACT_KEY)


def start_principal_diagnosis(
    claim_lines: DataFrame,
    diagnosis_map: DataFrame,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``principal_diagnosis_table`` at ``path``, using the lowest ``line_no`` even if it arrives late."""
    principal_diagnoses_df = (
        mapped_diagnoses(claim_lines, diagnosis_map)
        .groupBy(*ABSTRACT_KEY)
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("icd_code", "line_no").alias("diag_p"),
            F.min_by("poa", "line_no").alias("poa_p"),
            F.count("*").alias("mapped_lines"),
        )
    )
    return start_upserts(
        principal_diagnoses_df,
        principal_diagnosis_table(claim_lines.sparkSession, path),
        interval,
    )


def delivery_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of delivery encounters and their diagnosis-related groups."""
    schema = "encounter_id string, patient_id string, organization_id string, admission_day date, msdrg string"
    return StoredTable(spark, path, schema, [ENCOUNTER_KEY])


def start_delivery_register(
    encounters: DataFrame,
    procedure_lines: DataFrame,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``delivery_table`` at ``path`` from two streams whose rows may arrive in either order.

    A stream-stream join would keep every row of both sides in state. Aggregating their union keeps one row
    per encounter, which is upserted into the register once both sides have arrived.
    """
    visit = F.struct(
        PATIENT_KEY, ORGANIZATION_KEY, F.col("start_day").alias("admission_day")
    )
    visits_df = with_stay_dates(typed_encounters(encounters)).select(
        ENCOUNTER_KEY, visit.alias("visit")
    )
    deliveries_df = procedure_lines.where(is_delivery(F.col("code"))).select(
        ENCOUNTER_KEY, "code"
    )
    matched_df = (
        visits_df.unionByName(deliveries_df, allowMissingColumns=True)
        .groupBy(ENCOUNTER_KEY)
        .agg(
            F.max("visit").alias("visit"), delivery_group(F.col("code")).alias("msdrg")
        )
        .where(F.col("visit").isNotNull() & F.col("msdrg").isNotNull())
        .select(ENCOUNTER_KEY, "visit.*", "msdrg")
    )
    return start_upserts(
        matched_df, delivery_table(encounters.sparkSession, path), interval
    )


def patient_language_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of each patient's latest preferred language and all-time count of distinct answers."""
    schema = "patient_id string, latest_answer string, latest_time timestamp_ltz, distinct_answers bigint"
    return StoredTable(spark, path, schema, [PATIENT_KEY])


def start_patient_language(
    observations: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``patient_language_table`` at ``path``. An older answer never replaces a newer one.

    State holds each patient's latest answer and set of distinct answers, so batches need no lookup in the table.
    """
    latest_df = (
        language_answers(observations)
        .dropna(subset=[PATIENT_KEY, "answered"])
        .groupBy(PATIENT_KEY)
        .agg(
            F.min_by("answer", F.struct(-F.unix_seconds("answered"), "answer")).alias(
                "latest_answer"
            ),
            F.max("answered").alias("latest_time"),
            F.size(F.collect_set("answer")).alias("distinct_answers"),
        )
    )
    return start_upserts(
        latest_df, patient_language_table(observations.sparkSession, path), interval
    )
