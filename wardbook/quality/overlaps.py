"""Detect overlapping inpatient stays, where a patient is admitted before an earlier stay has ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.windows import max_measure, total, with_running_measures
from wardbook.plans.encounters import ENCOUNTER_KEY, inpatient_stays
from wardbook.plans.patients import PATIENT_KEY
from wardbook.sources.extracts import Source, open_extracts


def overlapping_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inpatient stays that start while the patient has an earlier stay open at any hospital.

    A running sum per patient (+1 for an admission, -1 for a discharge) avoids a self-join on stays.
    Discharges sort before admissions with the same timestamp.
    """
    encounters = open_extracts(spark, source).encounters
    events = inpatient_stays(encounters, PATIENT_KEY).selectExpr(
        ENCOUNTER_KEY,
        PATIENT_KEY,
        "stop",
        "stack(2, start, true, int(stop > start), stop, false, -int(stop > start)) AS (at, admits, change)",
    )
    events = with_running_measures(
        events,
        [PATIENT_KEY],
        order=["at", "admits", ENCOUNTER_KEY],
        measures={"open_stays": total("change"), "open_until": max_measure("stop")},
        key_source=encounters,
    )
    overlap_seconds = F.unix_seconds(F.least("stop", "open_until")) - F.unix_seconds(
        "at"
    )
    overlapping = events.where(F.col("admits") & (F.col("open_stays") > 0))
    return overlapping.select(
        ENCOUNTER_KEY,
        PATIENT_KEY,
        "open_stays",
        overlap_seconds.alias("overlap_seconds"),
    )
