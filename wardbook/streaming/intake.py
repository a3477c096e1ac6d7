"""Ingest encounter files: deduplicate, validate, enrich with codes, and accept or quarantine each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.codes import sex_code
from wardbook.operators.joins import join_dimension
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.encounters import ENCOUNTER_KEY, typed_encounters, with_stay_dates
from wardbook.plans.patients import PATIENT_KEY
from wardbook.plans.payers import PAYER_KEY, encode_payers
from wardbook.sources import files
from wardbook.sources.schemas import EXTRACT_SCHEMAS
from wardbook.streaming.feeds import cached, deduplicate_stream, start

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def validate_intake_encounters(
    encounters: DataFrame, patients: DataFrame, payers: DataFrame
) -> DataFrame:
    """Add ``outcome`` (the first failed check, or accepted), sex, payer category and discharge year to raw encounters."""
    patient_sex_df = patients.select(PATIENT_KEY, sex_code("gender").alias("sex"))
    df = join_dimension(
        with_stay_dates(typed_encounters(encounters)),
        patient_sex_df,
        PATIENT_KEY,
        spread_by=ENCOUNTER_KEY,
    )
    df = join_dimension(
        df,
        encode_payers(payers),
        PAYER_KEY,
        spread_by=ENCOUNTER_KEY,
        key_source=encounters,
    )
    outcome = (
        F.when(F.col("sex").isNull(), "unknown_patient")
        .when(F.expr("(stop >= start) IS NOT TRUE"), "bad_time")
        .when(F.expr("(cost >= 0) IS NOT TRUE"), "bad_charge")
        .otherwise(ACCEPTED)
    )
    return df.select(
        *encounters.columns,
        outcome.alias("outcome"),
        sex_code("sex").alias("sex"),
        "pay_cat",
        F.year("stop_day").alias("dsch_yr"),
    )


def start_encounter_intake(
    encounters: DataFrame,
    patients: DataFrame,
    payers: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new encounter to ``folder/accepted``, partitioned by year, or to ``folder/quarantine``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch overwrites only its own partitions, so retries are idempotent.
        with cached(batch_df) as cached_df, cached(
            validate_intake_encounters(cached_df, patients, payers)
        ) as validated_df:
            output_df = validated_df.withColumn("batch", F.lit(batch_id))
            is_valid = F.col("outcome") == ACCEPTED
            for name, condition, partition_cols in (
                (ACCEPTED, is_valid, ["dsch_yr", "batch"]),
                (QUARANTINE, ~is_valid, ["batch"]),
            ):
                writer = output_df.where(condition).write.option(
                    "partitionOverwriteMode", "dynamic"
                )
                writer.parquet(
                    f"{folder}/{name}", mode="overwrite", partitionBy=partition_cols
                )

    return start(
        deduplicate_stream(encounters, ENCOUNTER_KEY), write_batch, folder, interval
    )


def read_intake(spark: SparkSession, folder: str, table: str = ACCEPTED) -> DataFrame:
    """Read the ``accepted`` or ``quarantine`` table from an intake folder."""
    schema = f"{EXTRACT_SCHEMAS['encounters'].toDDL()}, outcome string, sex string, pay_cat string, dsch_yr int, batch bigint"
    path = f"{folder}/{table}"
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_small_dataframe(spark, [], schema)
    )
