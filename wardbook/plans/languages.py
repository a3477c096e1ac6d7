"""Preferred language: what patients answered, and a drawn stand-in where they weren't asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import LANGUAGE_WEIGHTS, language_code
from wardbook.functions.draws import weighted_choice
from wardbook.operators.joins import join_one_to_many
from wardbook.operators.sizing import materialize_if_large
from wardbook.plans.encounters import ENCOUNTER_KEY, distinct_encounters
from wardbook.plans.options import INPATIENT
from wardbook.sources.extracts import Source, open_extracts
from wardbook.sources.times import time_as_timestamp

LANGUAGE_QUESTION = "Preferred language"


def language_answers(observations: DataFrame) -> DataFrame:
    """Filter to non-null preferred language observations and add ``answer`` and ``answered``."""
    answers = observations.where(
        (F.col("description") == LANGUAGE_QUESTION) & F.col("obs_value").isNotNull()
    )
    return answers.withColumns(
        {
            "answer": F.col("obs_value"),
            "answered": time_as_timestamp(answers, "obs_time"),
        }
    )


def with_observed_language(visits: DataFrame, observations: DataFrame) -> DataFrame:
    """Add ``observed``, the encounter's earliest answer.

    Answers without a valid timestamp sort last, and ties are broken by the smallest value.
    """
    earliest_answer = F.min(F.struct(F.col("answered").isNull(), "answered", "answer"))[
        "answer"
    ]
    observed_languages = (
        language_answers(observations)
        .groupBy(ENCOUNTER_KEY)
        .agg(earliest_answer.alias("observed"))
    )
    return visits.join(observed_languages, ENCOUNTER_KEY, "left")


def with_language_fields(visits: DataFrame) -> DataFrame:
    """Add the language and its code, imputing missing languages by population-weighted sampling."""
    language = F.coalesce(
        "observed", weighted_choice([ENCOUNTER_KEY], "language", LANGUAGE_WEIGHTS)
    )
    return visits.withColumn("pls_wrtin", language).withColumn(
        "pls_abbr", language_code("pls_wrtin")
    )


def encounter_language(spark: SparkSession, source: Source) -> DataFrame:
    """Return the observed, reported and coded preferred language for each encounter."""
    extracts = open_extracts(spark, source)
    visits = with_observed_language(
        distinct_encounters(extracts.encounters), extracts.observations
    )
    return with_language_fields(visits).select(
        ENCOUNTER_KEY, "observed", "pls_wrtin", "pls_abbr"
    )


def encounter_language_answers(
    spark: SparkSession, source: Source, encounter_class: str = INPATIENT
) -> DataFrame:
    """Return the distinct language answers per encounter, to identify missing or conflicting answers.

    An encounter without answers gets one row with a null answer.
    """
    extracts = open_extracts(spark, source)
    answers = materialize_if_large(
        language_answers(extracts.observations)
        .groupBy(ENCOUNTER_KEY, "answer")
        .agg(F.count("*").alias("times_given"), F.min("answered").alias("first_time"))
    )
    conflict_flags = answers.groupBy(ENCOUNTER_KEY).agg(
        (F.count("*") > 1).alias("disputed")
    )
    visits = distinct_encounters(extracts.encounters, encounter_class).join(
        conflict_flags, ENCOUNTER_KEY, "left"
    )
    visit_answers = join_one_to_many(
        visits, answers, ENCOUNTER_KEY, spread_by="answer"
    ).fillna({"times_given": 0, "disputed": False})
    return visit_answers.select(
        ENCOUNTER_KEY, "answer", "times_given", "first_time", "disputed"
    )
