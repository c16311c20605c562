"""Fingerprint job inputs to detect stale output."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from landbase.sources.folders import join_path, list_matching_paths, write_marker

_FINGERPRINT_MARKER_PREFIX = "_inputs-"

# Increment whenever the layout of persisted tables changes, so that older tables are not reused.
_STORAGE_FORMAT_VERSION = 2


class StaleOutputError(RuntimeError):
    """An output folder contains results built from different layers, classes or settings."""


def fingerprint(spark: SparkSession, paths: Sequence[str], settings: str) -> str:
    """Hash the settings and each file's name, size and modification time, without opening any file."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    hash_expr = "bit_xor(xxhash64(_metadata.file_name, length, modificationTime))"
    n_files, digest = files.selectExpr("count(*)", hash_expr).first()
    return hashlib.sha256(
        f"{_STORAGE_FORMAT_VERSION} {n_files} {digest} {settings}".encode()
    ).hexdigest()[:24]


def has_fingerprint(spark: SparkSession, folder: str, input_fingerprint: str) -> bool:
    """Return whether a folder has a marker file for this fingerprint."""
    return bool(
        list_matching_paths(
            spark, folder, _FINGERPRINT_MARKER_PREFIX + input_fingerprint
        )
    )


def write_fingerprint(spark: SparkSession, folder: str, input_fingerprint: str) -> None:
    """Write a fingerprint marker file to a folder."""
    write_marker(
        spark, join_path(folder, _FINGERPRINT_MARKER_PREFIX + input_fingerprint)
    )


def bind_folder_to_inputs(
    spark: SparkSession, folder: str, input_fingerprint: str
) -> None:
    """Record the input fingerprint in a state folder. Raise ``StaleOutputError`` if it already has a different one."""
    if not list_matching_paths(spark, folder, f"{_FINGERPRINT_MARKER_PREFIX}*"):
        write_fingerprint(spark, folder, input_fingerprint)
    elif not has_fingerprint(spark, folder, input_fingerprint):
        raise StaleOutputError(
            f"The layers, classes or settings have changed since {folder} was started; use a new output folder"
        )
