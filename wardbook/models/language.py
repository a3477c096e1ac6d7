"""Impute preferred language from demographics, as a better alternative to population weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.models.reports import write_metrics
from wardbook.operators.joins import join_dimension
from wardbook.operators.slots import collect_slot_arrays
from wardbook.plans.languages import language_answers
from wardbook.plans.patients import PATIENT_KEY
from wardbook.sources.extracts import Source, open_extracts
from wardbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

# Peer groups from most to least specific, as (grouping columns, minimum number of peers).
PEER_GROUPS = (
    (("ethnicity", "race", "county"), 200),
    (("ethnicity", "race"), 10),
    (("ethnicity",), 10),
    ((), 1),
)


def stated_languages(observations: DataFrame) -> DataFrame:
    """Return each patient's most frequent answer as ``stated``, ignoring duplicates. Ties are broken alphabetically."""
    counts_df = (
        language_answers(observations).distinct().groupBy(PATIENT_KEY, "answer").count()
    )
    return counts_df.groupBy(PATIENT_KEY).agg(
        F.min_by("answer", F.struct(-F.col("count"), "answer")).alias("stated")
    )


def count_peer_votes(patients: DataFrame) -> DataFrame:
    """Build the model: each peer group's respondent count (``voters``) and top two languages (``leaders``)."""
    group_keys = F.array(*(_peer_group_key(level) for level in range(len(PEER_GROUPS))))
    respondents_df = patients.where(F.col("stated").isNotNull()).select(
        F.explode(group_keys).alias("peers"), "stated"
    )
    votes_df = respondents_df.groupBy("peers", "stated").count()
    top_two_df = collect_slot_arrays(
        votes_df,
        ["peers"],
        [F.desc("count"), "stated"],
        2,
        leaders=F.struct("stated", "count"),
    )
    return top_two_df.join(
        votes_df.groupBy("peers").agg(F.sum("count").alias("voters")), "peers"
    )


def with_predicted_language(patients: DataFrame, votes_df: DataFrame) -> DataFrame:
    """Add ``predicted``: the most common language in the most specific peer group that is large enough.

    The patient's own vote is excluded first, so each result is an exact leave-one-out prediction.
    The top two languages suffice, since removing one vote only changes the count of one language.
    """
    own_language = F.col("stated")

    def build_candidate(index: int) -> Column:
        candidate = F.get("leaders", index)
        peer_votes = candidate["count"] - candidate["stated"].eqNullSafe(
            own_language
        ).cast("int")
        return F.when(
            peer_votes > 0,
            F.struct(
                (-peer_votes).alias("rank"), candidate["stated"].alias("language")
            ),
        )

    top_language = F.least(build_candidate(0), build_candidate(1))["language"]
    peer_count = F.col("voters") - own_language.isNotNull().cast("int")
    result_df = patients.withColumn("predicted", F.lit(None).cast("string"))
    for level, (_, min_peers) in enumerate(PEER_GROUPS):
        prediction = F.coalesce(
            "predicted", F.when(peer_count >= min_peers, top_language)
        )
        result_df = (
            _with_votes(result_df, votes_df, level, patients)
            .withColumn("predicted", prediction)
            .drop(*votes_df.columns)
        )
    return result_df


def language_imputation_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each patient's stated language, if any, and the language predicted from similar patients.

    The leave-one-out accuracy and the majority-class baseline accuracy are written to
    ``output/language_imputation``.
    """
    tables = open_extracts(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/language_imputation"
    demographics_df = tables.patients.select(PATIENT_KEY, *PEER_GROUPS[0][0])
    patients = materialize(
        demographics_df.join(stated_languages(tables.observations), PATIENT_KEY, "left")
    )
    votes_df, baseline_metrics = materialize_with_metrics(
        count_peer_votes(patients),
        share=F.try_divide(F.max(F.col("leaders")[0]["count"]), F.max("voters")),
    )
    predictions_df = with_predicted_language(patients, votes_df).select(
        PATIENT_KEY, "stated", "predicted"
    )
    predictions_df, metrics = materialize_with_metrics(
        predictions_df, accuracy=F.expr("avg(int(predicted = stated))")
    )
    write_metrics(
        spark, folder, **metrics, most_common_accuracy=baseline_metrics["share"]
    )
    return predictions_df


def _peer_group_key(level: int) -> Column:
    return F.array(F.lit(str(level)), *PEER_GROUPS[level][0])


def _with_votes(
    df: DataFrame, votes_df: DataFrame, level: int, patients: DataFrame
) -> DataFrame:
    group_key = _peer_group_key(level)
    if PEER_GROUPS[level][0]:
        keys_df = patients.select(group_key.alias("peers"))
        return join_dimension(
            df.withColumn("peers", group_key),
            votes_df,
            "peers",
            spread_by=PATIENT_KEY,
            key_source=keys_df,
        )
    # The global group has no join key, so read its single row with a scalar subquery.
    global_votes = (
        votes_df.where(F.col("peers") == group_key)
        .select(F.struct("leaders", "voters"))
        .scalar()
    )
    return df.withColumns(
        {"leaders": global_votes["leaders"], "voters": global_votes["voters"]}
    )
