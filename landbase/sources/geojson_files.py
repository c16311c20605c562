"""Read and write holding seats as GeoJSON, with one FeatureCollection of bounded size per file."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from landbase.config import PUBLISHED_COLUMN_NAMES
from landbase.functions.columns import to_column_map, named, make_struct
from landbase.operators.export import (
    BASELINE_TYPES,
    PROPERTY_COLUMNS,
    build_point_features,
)
from landbase.sources.folders import join_path

GEOJSON_FOLDER = "seats_geojson"
CRS_NAME = "urn:ogc:def:crs:OGC:1.3:CRS84"


def write_geojson(
    baseline: DataFrame,
    output_dir: str,
    features_per_file: int = 20_000,
    n_points: int | None = None,
) -> DataFrame:
    """Write or overwrite ``seats_geojson`` in ``output_dir`` and read back the holdings that have a location.

    A FeatureCollection is one document, so points are hash-partitioned by holding ID into files of roughly
    ``features_per_file`` each. Without ``n_points`` the baseline is evaluated twice, so pass a materialized one.
    """
    points = build_point_features(baseline)
    n_files = math.ceil(
        (points.count() if n_points is None else n_points) / features_per_file
    )
    if n_files:
        with_file_no = points.withColumns(
            to_column_map(file_no=f"pmod(xxhash64(holding_id), {n_files})")
        )
        file_groups = with_file_no.repartition("file_no").groupBy("file_no")
    else:
        # A global aggregation still produces one empty collection when there are no points.
        file_groups = points.groupBy()
    sorted_features = "sort_array(collect_list(struct(holding_id, feature))).feature"
    collections = file_groups.agg(*named(features=sorted_features)).select(
        *named(
            type=lit("FeatureCollection"),
            crs=make_struct(
                type=lit("name"), properties=make_struct(name=lit(CRS_NAME))
            ),
            features="features",
        )
    )
    path = join_path(output_dir, GEOJSON_FOLDER)
    collections.write.option("maxRecordsPerFile", 1).json(
        path, mode="overwrite", ignoreNullFields=False
    )
    return read_geojson(
        baseline.sparkSession, output_dir, dict(baseline.dtypes)["holding_id"]
    )


def read_geojson(
    spark: SparkSession, output_dir: str, key_type: str = "bigint"
) -> DataFrame:
    """Read the published features using the baseline's column names and types."""
    types = BASELINE_TYPES | {"holding_id": key_type}
    property_fields = ",".join(
        f"{PUBLISHED_COLUMN_NAMES[c]}:{types[c]}" for c in PROPERTY_COLUMNS
    )
    feature_schema = f"struct<geometry:struct<coordinates:array<double>>,properties:struct<{property_fields}>>"
    reader = spark.read.schema(f"features array<{feature_schema}>")
    collections = reader.json(
        join_path(output_dir, GEOJSON_FOLDER), multiLine=True, mode="FAILFAST"
    )
    return collections.select(inline("features")).select(
        *named(
            **{
                name: f"properties.{PUBLISHED_COLUMN_NAMES[name]}"
                for name in PROPERTY_COLUMNS
            }
        ),
        *named(lat="geometry.coordinates[1]", lon="geometry.coordinates[0]"),
    )
