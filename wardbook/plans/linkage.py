"""Record linkage: identify patient registrations that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.text import UNKNOWN_SSN, bare_ssn
from wardbook.operators.components import connected_components
from wardbook.operators.windows import min_measure, total, with_group_measures
from wardbook.plans.patients import PATIENT_KEY
from wardbook.sources.extracts import Source, open_extracts

# Placeholders entered when the SSN is unknown. Matching on them would link unrelated patients.
PLACEHOLDER_SSNS = ("999999999", UNKNOWN_SSN)


def link_registrations(patients: DataFrame) -> DataFrame:
    """Return each patient's ``person_id`` and that person's number of ``registrations``."""
    ssn = F.when(~bare_ssn("ssn").isin(*PLACEHOLDER_SSNS), bare_ssn("ssn"))
    identifiers = (
        patients.withColumn("ssn", ssn)
        .unpivot(PATIENT_KEY, ["ssn", "drivers", "passport"], "kind", "number")
        .where(F.col("number") != "")
    )
    # Link patients who share an identifier to their minimum patient id to avoid pairwise edges.
    edges = with_group_measures(
        identifiers, ["kind", "number"], {"first_holder": min_measure(PATIENT_KEY)}
    )
    components = connected_components(edges, PATIENT_KEY, "first_holder").toDF(
        PATIENT_KEY, "person_id"
    )
    members = components.union(components.select("person_id", "person_id").distinct())
    members = with_group_measures(
        members,
        ["person_id"],
        {"registrations": total(F.lit(1))},
        key_source=components,
    )
    linked_patients = patients.select(PATIENT_KEY).join(members, PATIENT_KEY, "left")
    return linked_patients.withColumn(
        "person_id", F.coalesce("person_id", PATIENT_KEY)
    ).fillna({"registrations": 1})


def patient_linkage(spark: SparkSession, source: Source) -> DataFrame:
    """Link patients who share an SSN, driving licence or passport, directly or transitively.

    The ``person_id`` is the minimum patient id in each connected component.
    """
    return link_registrations(open_extracts(spark, source).patients)
