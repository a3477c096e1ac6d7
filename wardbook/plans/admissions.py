"""Populate administrative fields that health records lack with valid, mutually consistent codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import codes
from wardbook.functions.draws import uniform_choice
from wardbook.plans.encounters import ENCOUNTER_KEY, distinct_encounters
from wardbook.plans.options import INPATIENT
from wardbook.sources.extracts import Source, open_extracts


def with_admission_draws(
    rows: DataFrame, key: Sequence[str], is_newborn: Column | None = None
) -> DataFrame:
    """Add the type of care, and five fields sampled uniformly and deterministically from each row's ``key``.

    Newborns use separate point-of-origin codes, and only emergency admissions come through an
    emergency department. If ``is_newborn`` is given, it determines newborn status instead of a random draw.
    """
    admission_type = F.col("admtype_ns")
    origin = uniform_choice(key, "origin", codes.POINTS_OF_ORIGIN)
    newborn_origin = uniform_choice(key, "origin", codes.NEWBORN_POINTS_OF_ORIGIN)
    emergency_route = uniform_choice(key, "route", codes.EMERGENCY_ROUTES)
    sampled_type = uniform_choice(key, "admission", codes.ADMISSION_TYPES)
    if is_newborn is not None:
        non_newborn_types = [
            code for code in codes.ADMISSION_TYPES if code != codes.NEWBORN_ADMISSION
        ]
        sampled_type = F.when(is_newborn, codes.NEWBORN_ADMISSION).otherwise(
            uniform_choice(key, "admission", non_newborn_types)
        )
    return rows.withColumn("admtype_ns", sampled_type).withColumns(
        {
            "typcare": F.lit(codes.ACUTE_CARE),
            "srcpo_ns": F.when(
                admission_type == codes.NEWBORN_ADMISSION, newborn_origin
            ).otherwise(origin),
            "srcroute_ns": F.when(
                admission_type == codes.EMERGENCY_ADMISSION, emergency_route
            ).otherwise(codes.DIRECT_ROUTE),
            "disp": uniform_choice(key, "disposition", codes.DISPOSITIONS),
            "dnr": uniform_choice(key, "resuscitation", codes.RESUSCITATION_ORDERS),
        }
    )


def admission_draws(
    spark: SparkSession, source: Source, encounter_class: str = INPATIENT
) -> DataFrame:
    """Return the sampled administrative fields for each encounter of the given class."""
    visits = distinct_encounters(
        open_extracts(spark, source).encounters, encounter_class
    )
    admissions = with_admission_draws(visits, [ENCOUNTER_KEY])
    return admissions.select(
        ENCOUNTER_KEY, "typcare", "admtype_ns", "srcpo_ns", "srcroute_ns", "disp", "dnr"
    )
