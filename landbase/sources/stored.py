"""Parquet tables with atomic, idempotent batch updates.

Each batch is written to its own numbered directory, and readers only see committed directories.
Retrying a batch after a failure therefore neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    collect_set,
    desc,
    expr,
    from_json,
    lit,
    row_number,
    when,
)

from landbase.operators.skew import lookup_join, rows_per_task
from landbase.sources.folders import (
    join_path,
    list_committed_folders,
    list_committed_partitions,
    list_matching_paths,
    write_table,
)
from landbase.workspace import (
    resolve_hadoop_path,
    materialize,
    materialize_with_metrics,
)

TOMBSTONE_COL = "is_removed"
BUCKETS_SETTING = "spark.landbase.storeBuckets"

_MIN_BUCKETS = 8
_TASKS_OF_ROWS_PER_BUCKET = 4
_MAX_PUSHDOWN_KEYS = 256
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 500}


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one partition directory per batch."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return _create_empty_df(self.spark, self.schema).columns

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the written rows."""
        write_table(df.select(*self.columns), self.path, f"batch={batch_id}")
        return self._read([batch_id])

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(list_committed_partitions(self.spark, self.path, "batch"))

    def newest_first(self, before: int) -> Iterator[DataFrame]:
        """Lazily yield the committed batches with IDs below ``before``, newest first."""
        for batch_id in reversed(range(before)):
            if list_committed_folders(self.spark, self.path, f"batch={batch_id}"):
                yield self._read([batch_id])

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return _create_empty_df(self.spark, self.schema)
        batch_paths = (
            join_path(self.path, f"batch={batch_id}") for batch_id in batch_ids
        )
        return self.spark.read.schema(self.schema).parquet(*batch_paths)


class _BucketSegment(NamedTuple):
    """The directory written for one bucket by one version, holding either a full snapshot or a delta."""

    bucket: int
    version: int
    is_full: bool
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Each bucket is a full snapshot plus subsequent deltas.

    Rows are hash-bucketed by the first key column, so a batch reads and writes only the affected buckets.
    They are sorted by that column in small Parquet pages, so a small batch reads only the pages with its keys.
    A bucket that has ``max_change_sets`` deltas is compacted on its next update.

    The bucket count is derived from the row count unless ``spark.landbase.storeBuckets`` is set. If compaction
    finds that the table needs at least twice as many buckets, that version rebuckets all rows. Buckets thus stay
    small as a table grows from empty, and the total cost of rebucketing is at most two full rewrites.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    max_change_sets: int = 8
    _own_folders: set[str] = field(default_factory=set, init=False, compare=False)

    def versions(self) -> list[int]:
        """Return the committed version numbers that are still retained, oldest first."""
        return [_version(name) for name in self._folders()]

    def commit(self, version: int, changes_df: DataFrame) -> None:
        """Upsert rows by key, and delete those where ``is_removed`` is true.

        A version that is not newer than the latest is treated as already committed and ignored.
        """
        version_dirs = self._folders()
        if version_dirs and version <= _version(version_dirs[-1]):
            return
        if TOMBSTONE_COL not in changes_df.columns:
            changes_df = changes_df.withColumn(TOMBSTONE_COL, lit(False))
        df = changes_df.select(
            *_create_empty_df(self.spark, self.schema).columns,
            TOMBSTONE_COL,
            expr(f"{version}L AS _version"),
        )
        df, n_buckets = (
            (df, _parse_bucket_count(version_dirs)) if version_dirs else self._sized(df)
        )
        segments = self._live_parts(version_dirs)
        segment_counts = Counter(segment.bucket for segment in segments)
        buckets_to_compact = {
            bucket_id
            for bucket_id, count in segment_counts.items()
            if count > self.max_change_sets
        }
        if buckets_to_compact:
            df = materialize(df)
            buckets_to_compact &= self._touched(df, version_dirs)
            if new_bucket_count := self._outgrown(
                n_buckets, segments, buckets_to_compact
            ):
                n_buckets, buckets_to_compact = new_bucket_count, set(segment_counts)
            existing_df = self._merge(
                [
                    segment
                    for segment in segments
                    if segment.bucket in buckets_to_compact
                ]
            )
            df = df.unionByName(
                lookup_join(existing_df, df, self.keys, "left_anti"),
                allowMissingColumns=True,
            )

        bucket_col = self._bucket(n_buckets)
        kind_col = when(
            bucket_col.isin(sorted(segment_counts.keys() - buckets_to_compact)),
            "changes",
        ).otherwise("full")
        bucketed_df = df.withColumns(
            {"_bucket": bucket_col, "bucket": bucket_col, "kind": kind_col}
        ).hint("rebalance", "bucket")
        version_dir = f"{version:010d}-in-{n_buckets}"
        partition_cols = ["bucket", "kind"]
        write_table(
            bucketed_df.sortWithinPartitions(*partition_cols, self.keys[0]),
            self.path,
            version_dir,
            partition_cols,
            **_SMALL_PAGE_OPTIONS,
        )
        self._own_folders.add(version_dir)
        self._retire(version_dirs, segments)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        Time travel is only supported to just before the latest version or just after the first.
        ``near`` enables pruning: only rows that match it on the first key column are guaranteed to be returned.
        """
        version_dirs = [
            name
            for name in self._folders()
            if before is None or _version(name) < before
        ]
        segments = self._live_parts(version_dirs)
        if near is None or not segments:
            return self._merge(segments)
        key = self.keys[0]
        bucket_col = self._bucket(_parse_bucket_count(version_dirs))
        bucket_by_key = dict(
            near.select(expr(f"hex(string({key}))"), bucket_col)
            .distinct()
            .take(_MAX_PUSHDOWN_KEYS + 1)
        )
        if len(bucket_by_key) > _MAX_PUSHDOWN_KEYS:
            matching_buckets = self._touched(near, version_dirs)
            return self._merge(
                [segment for segment in segments if segment.bucket in matching_buckets]
            )
        # Every bucket has a page whose min/max range covers a given key, so restrict each key to its own bucket.
        key_type = dict(_create_empty_df(self.spark, self.schema).dtypes)[key]
        predicates = [
            f"_bucket = {bucket_id} AND {_build_equality_predicate(key, key_type, hex_value)}"
            for hex_value, bucket_id in bucket_by_key.items()
        ]
        return self._merge(
            [
                segment
                for segment in segments
                if segment.bucket in bucket_by_key.values()
            ],
            _build_or_predicate(predicates),
        )

    def _folders(self) -> list[str]:
        return list_committed_folders(self.spark, self.path, "*-in-*")

    def _sized(self, initial_df: DataFrame) -> tuple[DataFrame, int]:
        if configured_buckets := self.spark.conf.get(BUCKETS_SETTING, None):
            return initial_df, int(configured_buckets)
        df, metrics = materialize_with_metrics(initial_df, n_rows="count(*)")
        return df, max(metrics["n_rows"] // _get_rows_per_bucket(df), _MIN_BUCKETS)

    def _outgrown(
        self,
        n_buckets: int,
        segments: Sequence[_BucketSegment],
        buckets_to_compact: set[int],
    ) -> int | None:
        """Return the required bucket count if it is at least twice the current count, otherwise None.

        The full table is counted only if the buckets to compact are oversized, to rule out a single hot key.
        """
        if not buckets_to_compact or self.spark.conf.get(BUCKETS_SETTING, None):
            return None
        compacted_df = self._merge(
            [segment for segment in segments if segment.bucket in buckets_to_compact]
        )
        if compacted_df.count() // _get_rows_per_bucket(compacted_df) < 2 * len(
            buckets_to_compact
        ):
            return None
        required_buckets = self._merge(segments).count() // _get_rows_per_bucket(
            compacted_df
        )
        return required_buckets if required_buckets >= 2 * n_buckets else None

    def _bucket(self, n_buckets: int) -> Column:
        return expr(f"pmod(xxhash64(string({self.keys[0]})), {n_buckets})")

    def _touched(self, df: DataFrame, version_dirs: Sequence[str]) -> set[int]:
        return set(
            df.agg(
                collect_set(self._bucket(_parse_bucket_count(version_dirs)))
            ).first()[0]
        )

    def _live_parts(self, version_dirs: Sequence[str]) -> list[_BucketSegment]:
        """Return each bucket's latest snapshot and subsequent deltas, using these versions' latest bucket layout."""
        if not version_dirs:
            return []
        segments_by_bucket = defaultdict(list)
        for path in list_matching_paths(
            self.spark,
            self.path,
            f"*-in-{_parse_bucket_count(version_dirs)}/bucket=*/kind=*",
        ):
            version_dir, bucket_dir, kind_dir = path.split("/")[-3:]
            if version_dir in version_dirs:
                segment = _BucketSegment(
                    int(bucket_dir.partition("=")[2]),
                    _version(version_dir),
                    kind_dir == "kind=full",
                    path,
                )
                segments_by_bucket[bucket_dir] = (
                    [segment]
                    if segment.is_full
                    else [*segments_by_bucket[bucket_dir], segment]
                )
        return [
            segment for segments in segments_by_bucket.values() for segment in segments
        ]

    def _merge(
        self, segments: Sequence[_BucketSegment], predicate: str = "true"
    ) -> DataFrame:
        schema = (
            f"{self.schema}, {TOMBSTONE_COL} boolean, _version bigint, _bucket bigint"
        )

        def read_segments(is_full: bool) -> DataFrame:
            paths = [segment.path for segment in segments if segment.is_full == is_full]
            segments_df = (
                self.spark.read.schema(schema).parquet(*paths)
                if paths
                else _create_empty_df(self.spark, schema)
            )
            return segments_df.where(predicate).drop("_bucket")

        df = read_segments(is_full=True)
        if not all(segment.is_full for segment in segments):
            version_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            latest_changes_df = (
                read_segments(is_full=False)
                .withColumn("_age", version_rank)
                .where("_age = 1")
                .drop("_age")
            )
            df = lookup_join(df, latest_changes_df, self.keys, "left_anti").unionByName(
                latest_changes_df
            )
        return df.where(f"{TOMBSTONE_COL} IS NOT TRUE").drop(TOMBSTONE_COL, "_version")

    def _retire(
        self, previous_dirs: Sequence[str], previous_segments: Sequence[_BucketSegment]
    ) -> None:
        """Delete obsolete versions written by this instance, keeping any needed to replay the latest version."""
        required_versions = {segment.version for segment in previous_segments}
        for version_dir in self._own_folders.intersection(previous_dirs[1:-1]):
            if _version(version_dir) not in required_versions:
                file_system, hadoop_path = resolve_hadoop_path(
                    self.spark, join_path(self.path, version_dir)
                )
                file_system.delete(hadoop_path, True)
                self._own_folders.remove(version_dir)


def _build_equality_predicate(key: str, key_type: str, hex_value: str | None) -> str:
    return (
        f"{key} IS NULL"
        if hex_value is None
        else f"{key} = cast(string(X'{hex_value}') AS {key_type})"
    )


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Combine the conditions into a balanced OR tree.

    Parquet checks each leaf against its page index, whereas for an IN list it uses only the min/max range.
    """
    if midpoint := len(conditions) // 2:
        return f"({_build_or_predicate(conditions[:midpoint])} OR {_build_or_predicate(conditions[midpoint:])})"
    return conditions[0] if conditions else "false"


def _get_rows_per_bucket(df: DataFrame) -> int:
    return _TASKS_OF_ROWS_PER_BUCKET * rows_per_task(df)


def _parse_bucket_count(version_dirs: Sequence[str]) -> int:
    return int(version_dirs[-1].rpartition("-")[2])


def _version(folder: str) -> int:
    return int(folder.partition("-")[0])


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(1)
        .select(from_json(lit("{}"), schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
