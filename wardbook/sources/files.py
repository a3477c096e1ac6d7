"""Path and small-file utilities built on the Hadoop file systems that Spark uses."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the files and folders that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """``path`` as an absolute URI, which means the same to every executor and to other libraries."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_file_sizes(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the relative path and size in bytes of every file under ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory():
            yield from (
                (f"{name}/{subpath}", size)
                for subpath, size in list_file_sizes(spark, f"{folder}/{name}")
            )
        else:
            yield name, status.getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())
    commit_path(spark, temp_path, path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def commit_path(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or folder ``draft`` to its final ``path``, which must not already exist."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_hadoop_path(spark, draft)[1], target_path
    ):
        raise FileExistsError(f"{path} is already taken")


def is_claimed_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and has an ownership marker from a previous run."""
    return exists(spark, _marker_path(path)) and exists(spark, path)


def claim_output(spark: SparkSession, path: str) -> str:
    """Mark ``path`` as job output that a rerun may overwrite. Raise if it already exists without a marker.

    The marker is a hidden sibling file, so it also covers partial output from an interrupted run.
    """
    file_system, marker = _resolve_hadoop_path(spark, _marker_path(path))
    if not file_system.exists(marker):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} wasn't written by this library; choose another output folder"
            )
        file_system.createNewFile(marker)
    return path


def check_no_input_overlap(table: DataFrame, path: str) -> None:
    """Raise if the output ``path`` equals, contains or is nested under an input path of ``table``."""
    output_prefix = f"{qualify_path(table.sparkSession, path)}/"
    for relation in _file_relations(table):
        for root in relation.location().rootPaths().mkString("\0").split("\0"):
            if f"{root}/".startswith(output_prefix) or output_prefix.startswith(
                f"{root}/"
            ):
                raise FileExistsError(
                    f"{path} is also the input; choose another output folder"
                )


def reads_csv(table: DataFrame) -> bool:
    """Return whether the query plan of ``table`` scans CSV files or calls ``from_csv``."""
    uses_from_csv = "from_csv(" in table._jdf.queryExecution().analyzed().toString()
    return uses_from_csv or any(
        relation.toString() == "csv" for relation in _file_relations(table)
    )


def _marker_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder or '.'}/.{name}.wardbook"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _file_relations(table: DataFrame) -> Iterator:
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            yield leaf.relation()
