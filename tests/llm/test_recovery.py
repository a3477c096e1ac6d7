"""Tests that operators return the same rows after shuffle output is lost, as happens when an executor fails."""

import threading
import time
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import count_rows_by
from tests.support import settings
from wardbook.llm import queries
from wardbook.llm.conversation_repair import repair_conversations
from wardbook.llm.corpus import read_table

# Spark aborts a stage after four consecutive failed attempts.
NUM_FAILURES = 3


@contextmanager
def losing_shuffle_output(spark, every_seconds):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(NUM_FAILURES):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def chat_report(spark, folder):
    return queries.chat_digests(read_table(spark, folder, "conversations"))


def repair_report(spark, folder):
    return queries.repair_digests(read_table(spark, folder, "conversations"))


def test_lost_shuffle_output_is_recomputed(spark, data_dir):
    rows_read = spark.sparkContext.accumulator(0)
    turns = read_table(spark, str(data_dir / "sf0.001"), "conversations")
    repaired_df = repair_conversations(
        turns.withColumn("text", F.udf(lambda text: rows_read.add(1) or text)("text"))
    )
    baseline = repaired_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    assert repaired_df.collect() == baseline and rows_read.value == turns.count()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert repaired_df.collect() == baseline and rows_read.value == 2 * turns.count()


@pytest.mark.parametrize(
    "report",
    [
        queries.line_dedup_report,
        queries.token_store_report,
        queries.contamination_report,
        queries.near_duplicate_report,
        queries.shard_report,
        queries.search_report,
        chat_report,
        repair_report,
    ],
)
def test_report_recovers_from_lost_shuffle_output(spark, data_dir, report):
    folder = str(data_dir / "sf0.001")
    start_time = time.monotonic()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        baseline = count_rows_by(report(spark, folder), "*")
        with losing_shuffle_output(
            spark, (time.monotonic() - start_time) / (NUM_FAILURES + 2)
        ):
            assert count_rows_by(report(spark, folder), "*") == baseline
