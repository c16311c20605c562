"""Manage the working directory shared by all executors and the intermediate results materialized there."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from landbase.functions.columns import named

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_ACTIONS = 8

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared working directory, setting it as the checkpoint directory if none is set.

    It must be configured except in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="landbase-")
        _delete_on_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def materialize_with_metrics(
    table: DataFrame, keep: str = "true", **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows matching the ``keep`` predicate and compute metrics over all rows in the same pass.

    Metrics are observed in the final stage, which Spark counts once; earlier stages may be rerun after a failure.
    """
    observation = Observation()
    return (
        materialize(table.observe(observation, *named(**metrics)).where(keep)),
        observation.get,
    )


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    spark = tables[0].sparkSession
    shared_folder(spark)
    return run_concurrently(spark, *(table.checkpoint for table in tables))


def materialize_as_table(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Use instead of ``materialize`` for iterative self-joins.

    A checkpoint inherits its plan's size estimate, which every self-join would square. The output
    directory is deleted when the application exits.
    """
    return table.sparkSession.read.schema(table.schema).parquet(
        write_temp_files(table, "parquet", "zstd")
    )


def write_temp_files(table: DataFrame, file_format: str, compression: str) -> str:
    """Write a DataFrame under the shared directory and return the new path, which is deleted on application exit."""
    spark = table.sparkSession
    shared_folder(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    table.write.format(file_format).option("compression", compression).save(path)
    _delete_on_exit(spark, path)
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def working_scope(spark: SparkSession) -> Iterator[None]:
    """Track the temporary files this thread writes in a ``with`` block and delete them when it exits."""
    temp_paths = []
    token = _scoped_folders.set(temp_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, hadoop_path in (
            resolve_hadoop_path(spark, path) for path in temp_paths
        ):
            file_system.delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. If an action fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _delete_on_exit(spark: SparkSession, temp_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    file_system.deleteOnExit(hadoop_path)
