"""Edit checks (validation rules) that quarantine invalid encounters before submission."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import sex_code
from wardbook.functions.text import MAX_CHARGE
from wardbook.plans.encounters import (
    ENCOUNTER_KEY,
    join_encounter_dimension,
    distinct_encounters,
)
from wardbook.plans.facilities import ORGANIZATION_KEY
from wardbook.plans.options import INPATIENT
from wardbook.plans.patients import PATIENT_KEY, encode_patients
from wardbook.plans.payers import PAYER_KEY
from wardbook.sources.extracts import Extracts, Source, open_extracts, write_table
from wardbook.sources.scratch import resolve_output_folder


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules whose failure condition is true. A null condition counts as a pass."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )


def encounter_rules() -> dict[str, Column]:
    """Return the failure condition for each encounter edit check. Comparisons with an invalid operand don't fail."""
    has_patient = F.col("has_patient")
    cost = F.col("cost")
    admission_date = F.col("start_day")
    return {
        "unknown_patient": has_patient.isNull(),
        "unknown_organization": F.col("has_organization").isNull(),
        "unknown_payer": F.col("has_payer").isNull(),
        "bad_start": F.col("start").isNull(),
        "bad_stop": F.col("stop").isNull(),
        "stop_before_start": F.col("stop") < F.col("start"),
        "bad_charge": cost.isNull() | (cost < 0),
        "charge_capped": cost >= MAX_CHARGE + 1,
        "bad_birth": has_patient & F.col("born").isNull(),
        "bad_sex": has_patient & (sex_code("sex") == "U"),
        "before_birth": admission_date < F.col("born"),
        "after_death": admission_date > F.col("died"),
    }


def checked_encounters(tables: Extracts, encounter_class: str = INPATIENT) -> DataFrame:
    """Return each distinct encounter with its original columns and an array of its ``failed_rules``."""
    encounters = distinct_encounters(tables.encounters, encounter_class)
    for name, dimension, join_key in (
        (
            "patient",
            encode_patients(tables.patients).select(PATIENT_KEY, "born", "died", "sex"),
            PATIENT_KEY,
        ),
        (
            "organization",
            tables.organizations.select(ORGANIZATION_KEY),
            ORGANIZATION_KEY,
        ),
        ("payer", tables.payers.select(PAYER_KEY), PAYER_KEY),
    ):
        encounters = join_encounter_dimension(
            encounters,
            tables,
            dimension.withColumn(f"has_{name}", F.lit(True)),
            join_key,
        )
    return encounters.select(
        *tables.encounters.columns,
        failed_rules(encounter_rules()).alias("failed_rules"),
    )


def submission_edit_checks(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the inpatient encounters, and return one row per encounter and failed rule.

    All encounters are written to ``output/checked_encounters`` in a single pass, partitioned into
    ``status=accepted`` and ``status=quarantined``. Quarantined rows include the names of their failed rules.
    """
    path = f"{resolve_output_folder(spark, output)}/checked_encounters"
    failure_count = F.size("failed_rules")
    validated = checked_encounters(open_extracts(spark, source))
    validated = validated.withColumn(
        "status", F.when(failure_count == 0, "accepted").otherwise("quarantined")
    )
    quarantined = write_table(validated, path, "status").where(
        F.col("status") == "quarantined"
    )
    return quarantined.select(
        ENCOUNTER_KEY,
        F.explode("failed_rules").alias("rule_name"),
        failure_count.alias("failures"),
    )
