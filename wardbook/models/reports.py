"""Write evaluation metrics alongside a model."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from wardbook.operators.sizing import create_small_dataframe
from wardbook.sources.delimited import write_csv

log = logging.getLogger(__name__)


def write_metrics(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    """Log the metrics, and write them to ``folder/metrics`` as CSV."""
    log.info("%s: %s", folder, metrics)
    write_csv(
        create_small_dataframe(
            spark, metrics.items(), "metric string, value double"
        ).coalesce(1),
        f"{folder}/metrics",
    )
