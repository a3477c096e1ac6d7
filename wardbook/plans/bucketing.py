"""Bucket the extracts by encounter, so that their lines aren't reshuffled for every abstract.

Encounters, procedures, claims and observations share the same hash buckets. An abstract then aggregates and
joins them bucket by bucket, within one stage. A catch-all account would skew its bucket into a task of unbounded
size, so the rows of such encounters are stored separately, in unbucketed files that many tasks can share.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.joins import join_dimension
from wardbook.operators.sizing import get_shuffle_partitions
from wardbook.plans.encounters import ENCOUNTER_KEY
from wardbook.plans.publishing import publish_abstract
from wardbook.session import run_concurrently
from wardbook.sources.buckets import write_buckets
from wardbook.sources.editions import create_edition, complete_edition
from wardbook.sources.extracts import (
    APART,
    BUCKETS,
    BY_ENCOUNTER,
    Source,
    open_extracts,
    with_encounter_store,
)
from wardbook.sources.schemas import ENCOUNTER_TABLES
from wardbook.sources.scratch import materialize_with_metrics, resolve_output_folder
from wardbook.sources.times import with_text_times, with_typed_times

log = logging.getLogger(__name__)

MAX_ROWS_PER_ENCOUNTER = 10_000


def store_by_encounter(
    spark: SparkSession,
    source: Source,
    output: str,
    num_buckets: int | None = None,
    max_rows: int = MAX_ROWS_PER_ENCOUNTER,
) -> str:
    """Write the four encounter tables, with typed times, to ``output/by_encounter``, and return the folder.

    Any job with ``output`` among its source folders reads those tables from there. The store is published
    atomically and contains every row. Encounters with more than ``max_rows`` rows in total, and rows with a null
    encounter key, are stored unbucketed. ``num_buckets`` defaults to the number of shuffle partitions; choose it
    so that each bucket is a suitable size for one task.
    """
    tables, num_buckets = open_extracts(
        spark, source
    ), num_buckets or get_shuffle_partitions(spark)
    encounter_keys = reduce(
        DataFrame.union,
        (tables.table(name).select(ENCOUNTER_KEY) for name in ENCOUNTER_TABLES),
    )
    hot_keys = (
        encounter_keys.dropna()
        .groupBy(ENCOUNTER_KEY)
        .count()
        .where(F.col("count") > max_rows)
    )
    hot_keys, metrics = materialize_with_metrics(hot_keys, encounters=F.count("*"))
    folder = create_edition(spark, f"{output}/{BY_ENCOUNTER}")

    def write_encounter_table(name: str) -> None:
        rows = with_typed_times(with_text_times(tables.table(name)))
        joined = join_dimension(
            rows.withColumn("content", F.hash("*")),
            hot_keys,
            ENCOUNTER_KEY,
            spread_by="content",
        )
        is_hot_or_null = F.col("count").isNotNull() | F.col(ENCOUNTER_KEY).isNull()
        joined.where(is_hot_or_null).select(rows.columns).write.parquet(
            f"{folder}/{APART}/{name}"
        )
        write_buckets(
            joined.where(~is_hot_or_null).select(rows.columns),
            f"{folder}/{BUCKETS}/{name}",
            ENCOUNTER_KEY,
            num_buckets,
        )

    run_concurrently(spark, write_encounter_table, ENCOUNTER_TABLES)
    complete_edition(
        spark,
        folder,
        {
            BUCKETS: num_buckets,
            "max_rows": max_rows,
            "encounters_apart": metrics["encounters"],
        },
    )
    log.info(
        "stored %d buckets in %s, and kept %d encounters apart",
        num_buckets,
        folder,
        metrics["encounters"],
    )
    return folder


def bucketed_discharge_abstract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_rows: int = MAX_ROWS_PER_ENCOUNTER,
) -> DataFrame:
    """Bucket the extracts by encounter, publish the discharge file from that store, and return its records."""
    tables = open_extracts(spark, source)
    output = resolve_output_folder(spark, output)
    store_folder = store_by_encounter(spark, tables, output, max_rows=max_rows)
    return publish_abstract(
        spark, with_encounter_store(spark, tables, store_folder), output
    ).records()
