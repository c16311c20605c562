"""A registry stored for repeated use: typed, located, and with both layers in the same buckets of the parcel key."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landbase.config import PARCELS, REGISTRY, SUBPARCELS, RegistrySource
from landbase.functions.numbers import sum_counts
from landbase.operators.conform import conform_columns
from landbase.operators.geometry import parcel_centroids
from landbase.operators.skew import broadcast_if_small, rows_per_task
from landbase.sources.buckets import IS_SKEWED_COL, BucketedTable, BucketSpec
from landbase.sources.coordinate_systems import write_projection_file
from landbase.sources.folders import join_path, write_table
from landbase.workspace import materialize_with_metrics, run_concurrently

_CENTROID_FIELDS = {"lon": "centroid_lon", "lat": "centroid_lat"}
_FIELDS = {
    PARCELS: {
        "objectid": "objectid",
        **asdict(REGISTRY.parcel_fields),
        **_CENTROID_FIELDS,
    },
    SUBPARCELS: {"objectid": "objectid", **asdict(REGISTRY.subparcel_fields)},
}
_TASKS_OF_ROWS_PER_BUCKET = 4
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"

# What a snapshot's layers have beside the standard fields.
SNAPSHOT_COLUMNS = (*_CENTROID_FIELDS.values(), IS_SKEWED_COL)


def write_snapshot(
    records: DataFrame,
    subparcels: DataFrame,
    classes: DataFrame,
    epsg: int,
    folder: str,
) -> dict[str, DataFrame]:
    """Write or replace a data folder under the standard names, and return its tables as stored.

    One pass over the keys finds those that are too crowded for a bucket, and how many buckets the rows need.
    """
    spark = records.sparkSession
    limit = rows_per_task(records)
    per_key = (
        records.select("parcel_id")
        .union(subparcels.select("parcel_id"))
        .groupBy("parcel_id")
        .count()
    )
    is_crowded = f"count > {limit}"
    counts = {"n_rows": sum_counts("count"), "n_crowded": f"count_if({is_crowded})"}
    crowded, found = materialize_with_metrics(per_key, keep=is_crowded, **counts)
    crowded = broadcast_if_small(
        crowded.drop("count"), "64 + coalesce(octet_length(parcel_id), 0)"
    )
    n_buckets = max(
        found["n_rows"] // (_TASKS_OF_ROWS_PER_BUCKET * limit),
        spark.sparkContext.defaultParallelism,
    )
    bucketing = BucketSpec(
        min(n_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING))), found["n_crowded"]
    )

    def store(layer: str, rows: DataFrame) -> DataFrame:
        table = BucketedTable(
            spark, join_path(folder, layer), _FIELDS[layer]["parcel_id"], bucketing
        )
        return table.write(rows.withColumnsRenamed(_FIELDS[layer]), crowded)

    located = parcel_centroids(
        records.withColumn("shape", col("geom")), epsg
    ).withColumnRenamed("shape", "geom")
    writes = {
        PARCELS: lambda: store(PARCELS, located),
        SUBPARCELS: lambda: store(SUBPARCELS, subparcels),
        REGISTRY.class_table: lambda: write_table(
            classes, folder, REGISTRY.class_table
        ),
    }
    stored = dict(zip(writes, run_concurrently(spark, *writes.values()), strict=True))
    write_projection_file(spark, folder, PARCELS, epsg)
    return stored


def read_snapshot_parts(
    spark: SparkSession, data_dir: str, source: RegistrySource
) -> list[tuple[DataFrame, DataFrame]]:
    """Pairs of located records and sub-parcels that share no key with another pair, and together are the layers.

    There are none unless both layers are from one snapshot and the settings read them by their standard fields.
    """
    unrelated = (
        "name",
        "edition",
        "epsg",
        "class_table",
        "eligible_classes",
        "holding_key_type",
    )
    unrelated += ("multi_line_csv", "decimal_comma")
    if source != replace(
        REGISTRY, **{name: getattr(source, name) for name in unrelated}
    ):
        return []
    parcels = BucketedTable.find(spark, join_path(data_dir, PARCELS))
    cover = parcels and BucketedTable.find(spark, join_path(data_dir, SUBPARCELS))
    if not cover or cover.bucketing != parcels.bucketing:
        return []

    def conformed(rows: DataFrame, layer: str) -> DataFrame:
        # The stored keys are clean, and cleaning them again would hide their buckets from Spark.
        return conform_columns(
            rows,
            _FIELDS[layer],
            clean_keys=False,
            types={"holding_id": source.holding_key_type},
        )

    pairs = zip(parcels.parts(), cover.parts(), strict=True)
    return [
        (conformed(records, PARCELS), conformed(subparcels, SUBPARCELS))
        for records, subparcels in pairs
    ]
