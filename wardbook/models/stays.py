"""Predict length of stay and readmission risk for inpatient stays.

Both models are trained on earlier years and evaluated on later ones, matching how they would be used.
Categorical values are hashed into a fixed number of features, so model size doesn't grow with the data
and unseen or null values need no special handling.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.analytics.utilization import (
    READMISSION_DAYS,
    get_stays_with_next_admission,
)
from wardbook.functions.codes import sex_code
from wardbook.functions.dates import age_in_decades
from wardbook.functions.parsing import SECONDS_PER_DAY
from wardbook.models.reports import write_metrics
from wardbook.operators.sizing import create_small_dataframe
from wardbook.operators.windows import with_as_of_measures, total
from wardbook.plans.encounters import (
    ENCOUNTER_KEY,
    distinct_encounters,
    inpatient_stays,
)
from wardbook.plans.options import EMERGENCY, END_OF_RECORDS, INPATIENT
from wardbook.plans.patients import PATIENT_KEY, join_patients
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.files import claim_output
from wardbook.sources.scratch import materialize_with_metrics, resolve_output_folder

FIRST_SCORED_DAY = date(2022, 1, 1)
HASHED_FEATURES = 2**15

ADMISSION_FEATURES = [
    "age_decades",
    "sex",
    "reason_code",
    "organization_id",
    "payer_id",
    "time_of_day",
]
DISCHARGE_FEATURES = [
    "age_decades",
    "sex",
    "log_los",
    "log_recent_stays",
    "log_recent_emergencies",
]

# Ridge penalty, expressed as a pseudo-count of average stays per category.
_PRIOR_STAYS = 3.0
# Used to centre ages and to impute missing ones.
_TYPICAL_AGE_DECADES = 4.5
_RECENT_DAYS = 365


def with_admission_features(stays: DataFrame, tables: Extracts) -> DataFrame:
    """Add the ``ADMISSION_FEATURES``, all of which are known at admission time."""
    age_decades = F.coalesce(
        age_in_decades("born", "start_day"), F.lit(_TYPICAL_AGE_DECADES)
    )
    quarter_of_day = F.floor(
        F.pmod(F.unix_seconds("start"), F.lit(SECONDS_PER_DAY)) * 4 / SECONDS_PER_DAY
    )
    return join_patients(stays, tables, "left").withColumns(
        {
            "age_decades": F.least(F.greatest(age_decades, F.lit(0)), F.lit(11))
            - _TYPICAL_AGE_DECADES,
            "sex": sex_code("sex"),
            "time_of_day": quarter_of_day.cast("string"),
        }
    )


def with_recent_use(stays: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add log counts of the patient's stays and emergency visits that ended in the year before admission."""
    history_df = distinct_encounters(
        encounters.where(F.col("encounter_class").isin(INPATIENT, EMERGENCY))
    )
    deltas_df = history_df.selectExpr(
        PATIENT_KEY,
        "encounter_class",
        f"stack(2, date_add(stop_day, 1), 1, date_add(stop_day, {_RECENT_DAYS + 1}), -1) AS (event_day, change)",
    )
    class_by_feature = {
        "log_recent_stays": INPATIENT,
        "log_recent_emergencies": EMERGENCY,
    }
    measures = {
        name: total(F.when(F.col("encounter_class") == kind, F.col("change")))
        for name, kind in class_by_feature.items()
    }
    counts_df = with_as_of_measures(
        stays,
        deltas_df,
        [PATIENT_KEY],
        F.col("start_day"),
        measures,
        key_source=encounters,
    )
    return counts_df.withColumns(
        {name: F.log1p(F.coalesce(name, F.lit(0))) for name in class_by_feature}
    )


def predict_length_of_stay(model: PipelineModel, stays: DataFrame) -> DataFrame:
    """Add ``predicted_los``, in days, to stays that have the ``ADMISSION_FEATURES``."""
    return model.transform(stays).withColumn(
        "predicted_los", F.expm1(F.greatest("prediction", F.lit(0.0)))
    )


def predict_readmission(model: PipelineModel, stays: DataFrame) -> DataFrame:
    """Add ``risk``, the readmission probability, to stays that have the ``DISCHARGE_FEATURES``."""
    return model.transform(stays).withColumn("risk", vector_to_array("probability")[1])


def length_of_stay_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scored_from: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train a length-of-stay model on stays that ended before ``scored_from``, and score admissions from that date on.

    The model is a ridge regression of ln(1 + days). It is saved to ``output/length_of_stay`` with
    its mean absolute error on that scale and the error of a baseline that always predicts the median.
    """
    tables = open_extracts(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/length_of_stay"
    stays = with_admission_features(
        inpatient_stays(tables.encounters, PATIENT_KEY), tables
    )
    stays = stays.select(
        ENCOUNTER_KEY,
        "start_day",
        "stop_day",
        "los",
        F.log1p("los").alias("label"),
        *ADMISSION_FEATURES,
    )
    is_train = F.col("stop_day") < F.lit(scored_from)
    # Length of stay in whole days has low cardinality, so an exact median needs only a small histogram.
    stays, train_stats = materialize_with_metrics(
        stays,
        rows=F.count_if(is_train),
        median=F.median(F.when(is_train, F.col("los"))),
    )
    log_median = math.log1p(train_stats["median"] or 0)
    estimator = LinearRegression(
        solver="l-bfgs", standardization=False, maxIter=40, tol=1e-4
    )
    model = _fit_pipeline(
        estimator,
        stays.where(is_train),
        train_stats["rows"],
        ADMISSION_FEATURES,
        [log_median],
        folder,
    )

    predictions_df = predict_length_of_stay(
        model, stays.where(F.col("start_day") >= F.lit(scored_from))
    )
    predictions_df, metrics = materialize_with_metrics(
        predictions_df.select(ENCOUNTER_KEY, "los", "predicted_los"),
        model_error=F.avg(F.abs(F.log1p("predicted_los") - F.log1p("los"))),
        median_error=F.avg(F.abs(log_median - F.log1p("los"))),
    )
    write_metrics(spark, folder, training_stays=train_stats["rows"], **metrics)
    return predictions_df


def readmission_risk_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scored_from: date = FIRST_SCORED_DAY,
    records_end: date = END_OF_RECORDS,
) -> DataFrame:
    """Train a 30-day readmission risk model, and score discharges on or after ``scored_from``.

    The training and scoring periods both end early enough for every outcome to be observed. The logistic
    regression is saved to ``output/readmission_risk`` with its ROC AUC and mean predicted risk.
    """
    tables = open_extracts(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/readmission_risk"
    follow_up = timedelta(days=READMISSION_DAYS + 1)
    stays = (
        get_stays_with_next_admission(tables.encounters)
        .select(
            ENCOUNTER_KEY, PATIENT_KEY, "start", "start_day", "stop_day", "readmitted"
        )
        .transform(with_recent_use, tables.encounters)
        .transform(with_admission_features, tables)
        .withColumn("log_los", F.log1p(F.datediff("stop_day", "start_day")))
        .withColumn("label", F.col("readmitted").cast("double"))
        .select(ENCOUNTER_KEY, "stop_day", "readmitted", "label", *DISCHARGE_FEATURES)
    )
    is_train = F.col("stop_day") < F.lit(scored_from - follow_up)
    stays, train_stats = materialize_with_metrics(stays, rows=F.count_if(is_train))
    estimator = LogisticRegression(standardization=False, maxIter=40, tol=1e-4)
    model = _fit_pipeline(
        estimator,
        stays.where(is_train),
        train_stats["rows"],
        DISCHARGE_FEATURES,
        [0.0, 1.0],
        folder,
    )

    predictions_df = predict_readmission(
        model,
        stays.where(F.col("stop_day").between(scored_from, records_end - follow_up)),
    )
    predictions_df, metrics = materialize_with_metrics(
        predictions_df.select(ENCOUNTER_KEY, "readmitted", "label", "risk"),
        mean_risk=F.avg("risk"),
        share_readmitted=F.avg("label"),
    )
    has_both_classes = 0 < (metrics["share_readmitted"] or 0) < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(predictions_df)
        if has_both_classes
        else None
    )
    write_metrics(
        spark,
        folder,
        training_stays=train_stats["rows"],
        area_under_curve=auc,
        **metrics,
    )
    return predictions_df.drop("label")


def _fit_pipeline(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    row_count: int,
    feature_cols: list[str],
    prior_labels: list[float],
    folder: str,
) -> PipelineModel:
    # Add one row with null features per prior label, so the fit is defined for empty or single-class training data.
    prior_df = create_small_dataframe(
        train_df.sparkSession, ([label] for label in prior_labels), "label double"
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=HASHED_FEATURES
    )
    pipeline = Pipeline(
        stages=[
            hasher,
            estimator.setRegParam(_PRIOR_STAYS / (row_count + len(prior_labels))),
        ]
    )
    model_path = claim_output(train_df.sparkSession, f"{folder}/model")
    pipeline.fit(
        train_df.unionByName(prior_df, allowMissingColumns=True)
    ).write().overwrite().save(model_path)
    # Score with the reloaded model to avoid serializing the training summary into every task.
    return PipelineModel.load(model_path)
