"""Atomic publishing of multiple outputs, so readers never see a partial run or a mix of runs.

Each run writes to a new numbered directory under ``versions``, validates its output and then creates a commit
marker. The current version is the latest one with a marker. Published versions are immutable.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landbase.sources.csv_files import write_csv
from landbase.sources.folders import (
    join_path,
    list_matching_paths,
    write_marker,
    write_table,
)
from landbase.sources.geojson_files import write_geojson
from landbase.workspace import resolve_hadoop_path, run_concurrently

VERSIONS_FOLDER = "versions"

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_GLOB = "[0-9]" * 6 + "-*"


class PublicationError(RuntimeError):
    """Raised when a new version's files fail read-back validation."""


def get_current_version_path(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the latest published version."""
    markers = list_matching_paths(
        spark,
        join_path(output_dir, VERSIONS_FOLDER),
        f"{_VERSION_GLOB}/{_PUBLISHED_MARKER}",
    )
    if not markers:
        raise FileNotFoundError(f"Nothing has been published in {output_dir}")
    return markers[-1].removesuffix(f"/{_PUBLISHED_MARKER}")


@contextmanager
def new_version(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a new version directory, publishing it if the ``with`` block succeeds and deleting it on failure.

    Concurrent runs never share a directory. A killed run leaves its directory behind, but it is never published.
    """
    versions_root = join_path(output_dir, VERSIONS_FOLDER)
    versions = [
        int(path.rpartition("/")[2].partition("-")[0])
        for path in list_matching_paths(spark, versions_root, _VERSION_GLOB)
    ]
    version_dir = join_path(
        versions_root, f"{max(versions, default=0) + 1:06d}-{uuid.uuid4().hex[:12]}"
    )
    try:
        yield version_dir
    except BaseException:
        file_system, hadoop_path = resolve_hadoop_path(spark, version_dir)
        file_system.delete(hadoop_path, True)
        raise
    write_marker(spark, join_path(version_dir, _PUBLISHED_MARKER))


def publish_baseline(
    baseline_df: DataFrame,
    output_dir: str,
    n_holdings: int,
    n_located: int,
    **tables: DataFrame,
) -> str:
    """Atomically publish a materialized baseline as ``holdings_csv`` and ``seats_geojson``, plus any extra tables.

    The files are read back before committing. Unless they contain ``n_holdings`` records and ``n_located`` points,
    this raises ``PublicationError`` and the previous version stays current. Returns the new version's directory.
    """
    spark = baseline_df.sparkSession
    with new_version(spark, output_dir) as version_dir:
        n_records, n_points, *_ = run_concurrently(
            spark,
            lambda: write_csv(baseline_df, version_dir).count(),
            lambda: write_geojson(baseline_df, version_dir, n_points=n_located).count(),
            *(
                partial(write_table, df, version_dir, name)
                for name, df in tables.items()
            ),
        )
        if (n_records, n_points) != (n_holdings, n_located):
            raise PublicationError(
                f"Read back {n_records} of {n_holdings} records, {n_points} of {n_located} points"
            )
    return version_dir
