"""Jobs that build and publish the registry's holdings baseline and its variants."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from landbase.config import BASELINE_COLUMNS, REGISTRY, RegistrySource
from landbase.operators import diagnostics, export, land_use, seats, surface
from landbase.operators.surface import DuplicateKeyPolicy
from landbase.plans.inputs import Registry
from landbase.sources.csv_files import write_csv
from landbase.sources.folders import join_path, resolve_output_folder, write_table
from landbase.sources.geojson_files import write_geojson
from landbase.sources.publication import publish_baseline
from landbase.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


def holding_baseline(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    late_shapes: bool = False,
) -> DataFrame:
    """Return one row per registry holding, with its farmed area, counts and seat location.

    Raises ``MissingFieldsError``, listing all missing fields, if either layer lacks a configured field, and
    ``InvalidValuesError``, with counts per field, if holding ids or areas cannot be parsed. With
    ``late_shapes``, only seat geometries are reprojected, which is faster when geometries have many vertices.
    """
    return (
        Registry(spark, data_dir, registry)
        .baseline(late_shapes)
        .select(*BASELINE_COLUMNS)
    )


def strict_baseline(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the baseline keeping only the first record per key, without fallback values for the seat.

    Writes ``dropped_records``.
    """
    layers = Registry(spark, data_dir, registry)
    baseline = seats.holding_baseline(
        layers.parcels(DuplicateKeyPolicy.FIRST), borrow=False
    )
    folder = resolve_output_folder(spark, output_dir, "strict_baseline")
    write_table(
        surface.dropped_records(layers.records.drop("geom")), folder, "dropped_records"
    )
    return baseline.select(*BASELINE_COLUMNS)


def baseline_csv_export(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all holdings as ``holdings_csv``, and return the records read back from it."""
    folder = resolve_output_folder(spark, output_dir, "baseline_csv_export")
    return write_csv(holding_baseline(spark, data_dir, registry), folder)


def seat_geojson_export(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the located holdings as ``seats_geojson``, and return the features read back."""
    folder = resolve_output_folder(spark, output_dir, "seat_geojson_export")
    baseline, counts = materialize_with_metrics(
        holding_baseline(spark, data_dir, registry), n_points="count(lon, lat)"
    )
    return write_geojson(baseline, folder, **counts)


def baseline_full_run(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the layers, build and publish the baseline, and return one row of stage counts.

    Publishes ``holdings_csv``, ``seats_geojson`` and ``zone_summary`` together, as a new folder in ``versions``.
    If a field is missing, a value is invalid or a write fails, the previous version stays current. Logs each layer's
    fields and row count, parcels without sub-parcels and the zone summary. Counts are collected as observed metrics.
    """
    layers = Registry(spark, data_dir, registry)
    joined = layers.parcels(keep_unmatched=True)
    parcels, layer_counts = materialize_with_metrics(
        joined, keep=surface.IS_PARCEL, **diagnostics.LAYER_COUNTS
    )
    _log_layer_warnings(layers, layer_counts)
    baseline, stage_counts = materialize_with_metrics(
        seats.holding_baseline(parcels), **diagnostics.STAGE_COUNTS
    )

    n_holdings = stage_counts["n_holdings"]
    n_located = stage_counts.pop("n_located")
    folder = resolve_output_folder(spark, output_dir, "baseline_full_run")
    version_dir = publish_baseline(
        baseline,
        folder,
        n_holdings,
        n_located,
        zone_summary=diagnostics.zone_summary(baseline),
    )
    if log.isEnabledFor(logging.INFO):
        summary = spark.read.parquet(join_path(version_dir, "zone_summary")).first()
        log.info("Published in %s. Zone summary: %s", version_dir, summary.asDict())
    input_counts = {
        name: layer_counts[name]
        for name in ("n_parcel_rows", "n_subparcel_rows", "n_parcels")
    }
    metrics = (
        input_counts
        | stage_counts
        | {"n_csv_records": n_holdings, "n_points": n_located}
    )
    return spark.range(1, numPartitions=1).selectExpr(
        *(f"{count}L AS {name}" for name, count in metrics.items())
    )


def zone_summary(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Summarize the zone in one row: holding count, farmed and declared area, and mean farmed share."""
    return diagnostics.zone_summary(Registry(spark, data_dir, registry).baseline())


def holding_crop_mix(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Compute each holding's farmed area by crop group, to identify intensive horticulture."""
    parcels = Registry(spark, data_dir, registry).parcels(
        extra_areas=land_use.crop_group_areas()
    )
    return land_use.holding_crop_mix(parcels)


def eligibility_sensitivity(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Return holdings whose area or seat would change if an uncertain eligibility decision were reversed."""
    layers = Registry(spark, data_dir, registry)
    return land_use.compute_eligibility_sensitivity(
        layers.parcels(), layers.subparcels, layers.classes
    )


def located_holdings(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Return the baseline rows that have coordinates."""
    return export.located_holdings(holding_baseline(spark, data_dir, registry))


def export_columns(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Return the baseline with its published column names, for loading into downstream systems."""
    return export.select_export_columns(holding_baseline(spark, data_dir, registry))


def point_features(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Serialize each located holding as a GeoJSON Feature string for line-delimited output."""
    points = export.build_point_features(holding_baseline(spark, data_dir, registry))
    return points.withColumn(
        "feature", to_json("feature", {"ignoreNullFields": "false"})
    )


def _log_layer_warnings(layers: Registry, counts: dict[str, int]) -> None:
    row_counts = (counts["n_parcel_rows"], counts["n_subparcel_rows"])
    for (name, layer, _), n_rows in zip(layers.requirements(), row_counts, strict=True):
        log.info(
            "Layer %s has %d rows and the fields %s",
            name,
            n_rows,
            ", ".join(layer.columns),
        )
    log.info("Parcels and their land cover: %s", counts)
    if counts["n_childless"]:
        log.warning(
            "%(n_childless)d of %(n_parcels)d parcels have no sub-parcels, and no UAA",
            counts,
        )
