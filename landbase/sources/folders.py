"""Helpers for output folders and Parquet tables on any Hadoop-compatible file system."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landbase.workspace import resolve_hadoop_path, run_concurrently, shared_folder

log = logging.getLogger(__name__)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the shared folder."""
    folder = output_dir or join_path(
        shared_folder(spark), "landbase", f"{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, glob = resolve_hadoop_path(spark, join_path(folder, pattern))
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    )


def write_marker(spark: SparkSession, path: str, content: str = "") -> None:
    """Write a small marker or sidecar file."""
    file_system, marker = resolve_hadoop_path(spark, path)
    with closing(file_system.create(marker)) as file:
        file.write(content.encode())


def read_small_file(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the text of a layer's sidecar file, or None if it is missing or empty."""
    paths = list_matching_paths(spark, folder, name)
    content = (
        spark.read.text(paths, wholetext=True)
        .selectExpr("make_valid_utf8(value)")
        .first()
        if paths
        else None
    )
    return content[0].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}") if content else None


def list_committed_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of matching subfolders that have a ``_SUCCESS`` marker."""
    markers = list_matching_paths(spark, folder, f"{pattern}/_SUCCESS")
    return [marker.split("/")[-2] for marker in markers]


def list_committed_partitions(
    spark: SparkSession, table_path: str, partition_col: str
) -> list[int]:
    """Return the sorted values of an integer partition column whose folders have a ``_SUCCESS`` marker."""
    names = list_committed_folders(spark, table_path, f"{partition_col}=*")
    return sorted(int(name.partition("=")[2]) for name in names)


def write_table(
    table: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Write or overwrite the Parquet table ``name`` in a folder and read it back."""
    path = join_path(folder, name)
    writer = table.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by) or None
    )
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_table_if_absent(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Like ``write_table``, but reuse the existing table if an earlier run committed it."""
    if list_committed_folders(table.sparkSession, folder, name):
        return table.sparkSession.read.schema(table.schema).parquet(
            join_path(folder, name)
        )
    return write_table(table, folder, name)


def write_tables(
    spark: SparkSession, folder: str, /, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write or overwrite several tables concurrently and read them back."""
    writes = (
        partial(write_table, table, folder, name) for name, table in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))
