"""Materialize intermediate results on shared storage so that they survive executor loss.

The library never clears the ``spark.checkpoint.dir`` folder, because a returned DataFrame may still read
from it. Configure a retention policy instead. Only ``briefly_stored`` deletes the table that it writes there.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder set in ``spark.checkpoint.dir``, falling back to the context's checkpoint directory.

    Only a local session may leave both unset. It then uses a temporary folder that is deleted when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="wardbook-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/wardbook-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the ``output`` folder if given, otherwise a new scratch path."""
    return output.rstrip("/") if output else new_scratch_path(spark)


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``frame`` to Parquet once and read it back, enabling column pruning and size statistics."""
    path = new_scratch_path(frame.sparkSession)
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def briefly_stored(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` and delete it on exit. Derived results must be written inside the ``with`` block."""
    spark = frame.sparkSession
    temp_folder = new_scratch_path(spark)
    frame.write.parquet(temp_folder)
    try:
        yield spark.read.schema(frame.schema).parquet(temp_folder)
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and return it with the values of ``aggregates`` over the stored rows."""
    stored_df = materialize(frame)
    return (
        stored_df,
        stored_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``, preserving its partitioning and row order."""
    sc = frame.sparkSession.sparkContext
    folder = shared_folder(frame.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return frame.checkpoint()
