"""Bucketed tables that downstream jobs can group and join on the bucket key without a shuffle.

Each bucket is read by one task, so rows with skewed keys are stored separately, unbucketed, and shuffled as usual.
Both sets are partitions of one Parquet table, so other readers see all rows. Spark keeps the bucket spec in its
catalog; here it is saved in a marker file, so a later session can load the table from its folder alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from landbase.functions.columns import quoted
from landbase.operators.skew import lookup_join
from landbase.sources.folders import (
    join_path,
    list_matching_paths,
    write_marker,
    write_table,
)

IS_SKEWED_COL = "is_crowded"

_EVEN_PART = f"{IS_SKEWED_COL}=false"
_CROWDED_PART = f"{IS_SKEWED_COL}=true"
_BUCKETS_MARKER = "_buckets"


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing metadata. Tables with equal specs were written together and share each key's partition and bucket."""

    n_buckets: int
    n_crowded_keys: int
    token: str = field(default_factory=lambda: uuid.uuid4().hex)


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table bucketed by the column ``key``."""

    spark: SparkSession
    path: str
    key: str
    bucketing: BucketSpec

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> BucketedTable | None:
        """Return the table at ``path``, or None if this class has not completed a write there."""
        for marker in list_matching_paths(
            spark, path, f"{_EVEN_PART}/{_BUCKETS_MARKER}-*"
        ):
            _, n_buckets, n_skewed_keys, token, key = marker.rpartition("/")[2].split(
                "-"
            )
            return cls(
                spark, path, key, BucketSpec(int(n_buckets), int(n_skewed_keys), token)
            )
        return None

    def write(self, df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
        """Write or overwrite the table and read it back. ``skewed_keys`` must have exactly one column."""
        skewed_keys, n_buckets = skewed_keys.toDF(self.key), self.bucketing.n_buckets
        unskewed_df, skewed_df = (
            lookup_join(df, skewed_keys, [self.key], how)
            for how in ("left_anti", "left_semi")
        )
        # Overwriting this partition deletes the marker, so a partially overwritten table never looks complete.
        with self._catalog_entry() as table_name:
            writer = (
                unskewed_df.repartition(n_buckets, self.key)
                .write.bucketBy(n_buckets, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=join_path(self.path, _EVEN_PART),
            )
        write_table(skewed_df, self.path, _CROWDED_PART)
        marker = "-".join(
            map(str, [_BUCKETS_MARKER, *astuple(self.bucketing), self.key])
        )
        write_marker(self.spark, join_path(self.path, _EVEN_PART, marker))
        return self.spark.read.schema(df.schema).parquet(self.path).drop(IS_SKEWED_COL)

    def parts(self) -> list[DataFrame]:
        """Return the bucketed partition with its bucketing metadata, plus the skewed partition if any key is skewed."""
        skewed_df = self.spark.read.parquet(join_path(self.path, _CROWDED_PART))
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({skewed_df.schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.bucketing.n_buckets} BUCKETS"
                f" LOCATION {quoted(join_path(self.path, _EVEN_PART))}"
            )
            return [
                self.spark.table(table_name),
                *([skewed_df] if self.bucketing.n_crowded_keys else []),
            ]

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique external table name and drop the table on exit. Its files and existing plans stay valid."""
        table_name = f"landbase_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
