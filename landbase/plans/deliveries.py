"""Jobs that ingest delivered layer files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from landbase.config import (
    BASELINE_COLUMNS,
    DELIVERIES,
    PARCELS,
    REGISTRY,
    SUBPARCELS,
    DeliverySource,
    RegistrySource,
)
from landbase.functions.columns import to_column_map, named
from landbase.functions.numbers import finite_or_null
from landbase.functions.projection import WGS84
from landbase.operators import deliveries, geometry, seats, surface
from landbase.operators.diagnostics import STAGE_COUNTS
from landbase.plans.inputs import Registry
from landbase.sources.coordinate_systems import write_projection_file
from landbase.sources.folders import (
    join_path,
    resolve_output_folder,
    write_table,
    write_tables,
)
from landbase.sources.gis_exports import EXPORT_WRITERS
from landbase.sources.layers import (
    UNREADABLE_SHAPE_COL,
    read_delivered_files,
    read_table,
)
from landbase.sources.publication import publish_baseline
from landbase.workspace import (
    materialize,
    materialize_all,
    materialize_with_metrics,
    run_concurrently,
)

log = logging.getLogger(__name__)

# Portugal TM06, UTM zone 29N and WGS84.
ACCEPTED_EPSG_CODES = (3763, 32629, 4326)


def registry_snapshot(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a registry's exported layers as typed Parquet tables, and return the row count of each.

    Writes ``snapshot``, a data directory with standard table and field names and a declared CRS.
    Both layers are bucketed identically on the parcel key, and each record stores its centroid alongside its
    geometry. Downstream jobs can therefore build the parcels without a shuffle and without reading geometries.
    """
    folder = join_path(
        resolve_output_folder(spark, output_dir, "registry_snapshot"), "snapshot"
    )
    tables = Registry(spark, data_dir, registry).write_snapshot(folder)
    counts = (
        df.agg(*named(table_name=lit(name), n_rows="count(*)"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def gis_export_ingest(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest a parcel layer exported from a GIS, and return each loaded record with a geometry summary.

    Geometries may be WKT, WKB or GeoJSON. Writes the data directory ``loaded``, containing ``parcels``
    with standard field names and its CRS, and ``quarantined_shapes`` with the records whose geometry
    cannot be parsed. Nothing is written if a field is missing or the export declares no supported CRS.
    """
    layers = Registry(spark, data_dir, registry)
    export = layers.spatial_layer
    records = layers.as_records(export.rows.where(isnull(UNREADABLE_SHAPE_COL)))
    epsg = export.epsg(default=None if export.is_export else registry.epsg)

    folder = resolve_output_folder(spark, output_dir, "gis_export_ingest")
    loaded_dir = join_path(folder, "loaded")
    standardized = records.withColumnsRenamed(asdict(REGISTRY.parcel_fields))
    run_concurrently(
        spark,
        lambda: write_table(standardized, loaded_dir, PARCELS),
        lambda: write_table(
            export.rows.where(isnotnull(UNREADABLE_SHAPE_COL)),
            folder,
            "quarantined_shapes",
        ),
    )
    write_projection_file(spark, loaded_dir, PARCELS, epsg)
    if export.n_unreadable:
        log.warning(
            "%d records have an unreadable shape; see quarantined_shapes in %s",
            export.n_unreadable,
            folder,
        )

    loaded_layers = Registry(
        spark, loaded_dir, replace(REGISTRY, holding_key_type=registry.holding_key_type)
    )
    summaries = geometry.parcel_centroids(
        geometry.with_part_counts(loaded_layers.records), loaded_layers.epsg
    )
    return summaries.select(
        "objectid",
        lit(loaded_layers.epsg).alias("epsg"),
        *summaries.drop("objectid").columns,
    )


def parcel_layer_export(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    form: str = "geojson",
    output_dir: str | None = None,
) -> DataFrame:
    """Export the parcel layer for a GIS as 'geojson', 'csv_wkt' or 'parquet_wkb', and return the records read back.

    Writes a folder named after the format, and fails if an export already exists there. Invalid geometries
    are exported as null because GIS tools reject them. The result includes each geometry's part counts.
    """
    if form not in EXPORT_WRITERS:
        raise ValueError(
            f"The form is one of {', '.join(EXPORT_WRITERS)}, not {form!r}"
        )
    layers = Registry(spark, data_dir, registry)
    cleaned = geometry.nullify_invalid_geometries(layers.records).withColumnsRenamed(
        asdict(REGISTRY.parcel_fields)
    )
    folder = join_path(
        resolve_output_folder(spark, output_dir, "parcel_layer_export"), form
    )
    EXPORT_WRITERS[form](cleaned, folder, PARCELS, layers.epsg)
    exported = Registry(
        spark, folder, replace(REGISTRY, holding_key_type=registry.holding_key_type)
    )
    return geometry.with_part_counts(
        exported.records.select("objectid", "holding_id", "geom")
    ).drop("geom")


def required_fields_check(
    spark: SparkSession,
    data_dir: str,
    delivery: DeliverySource = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Check every delivered file for required fields before ingestion.

    Writes ``files_lacking_fields``, with one message per file listing all its missing fields.
    """
    lines = _read_lines(spark, data_dir, delivery)
    field_checks = materialize(
        deliveries.required_fields_check(lines, delivery.layer_fields)
    )
    folder = resolve_output_folder(spark, output_dir, "required_fields_check")
    _report_rejected_files(
        deliveries.missing_field_messages(field_checks), folder, "files_lacking_fields"
    )
    return field_checks


def parcel_layer_ingest(
    spark: SparkSession,
    data_dir: str,
    delivery: DeliverySource = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest delivered parcel lines, and return each line's status and typed values.

    Writes ``delivered_parcels``, with geometries normalized to multipolygons, and ``quarantined_parcels``.
    """
    folder = resolve_output_folder(spark, output_dir, "parcel_layer_ingest")
    parsed = _ingest_layer(spark, data_dir, delivery, PARCELS, folder)
    fields = delivery.layer_fields[PARCELS]
    return parsed.select("line_id", "status", *fields, *deliveries.shape_counts())


def subparcel_layer_ingest(
    spark: SparkSession,
    data_dir: str,
    delivery: DeliverySource = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest delivered land-cover lines, and return each line's status and typed values.

    Writes ``delivered_subparcels``, without geometry, and ``quarantined_subparcels``.
    """
    folder = resolve_output_folder(spark, output_dir, "subparcel_layer_ingest")
    parsed = _ingest_layer(spark, data_dir, delivery, SUBPARCELS, folder)
    return parsed.select("line_id", "status", *delivery.layer_fields[SUBPARCELS])


def layer_reprojection(
    spark: SparkSession,
    data_dir: str,
    delivery: DeliverySource = DELIVERIES,
    accepted: Sequence[int] = ACCEPTED_EPSG_CODES,
    output_dir: str | None = None,
) -> DataFrame:
    """Reproject delivered parcels from each file's CRS to WGS84, and return one row per vertex.

    Writes ``parcels_wgs84``, with full geometries, and ``files_in_other_systems``, listing the rejected files.
    """
    parsed = _parse_layer(spark, data_dir, delivery, PARCELS)
    valid_rows = deliveries.accepted_rows(parsed, PARCELS, delivery.layer_fields)
    folder = resolve_output_folder(spark, output_dir, "layer_reprojection")
    unsupported_crs_files = deliveries.files_in_other_systems(valid_rows, accepted)
    _report_rejected_files(unsupported_crs_files, folder, "files_in_other_systems")
    reprojected = geometry.reproject_from_declared_crs(valid_rows, accepted)
    stored = write_table(
        reprojected.withColumnRenamed("epsg", "source_epsg"), folder, "parcels_wgs84"
    )
    vertices = geometry.explode_vertices(stored.select("line_id", "geom"))
    return vertices.withColumns(
        {"lon": col("vertex")[0], "lat": col("vertex")[1]}
    ).drop("vertex")


def delivery_baseline(
    spark: SparkSession,
    data_dir: str,
    delivery: DeliverySource = DELIVERIES,
    registry: RegistrySource = REGISTRY,
    accepted: Sequence[int] = ACCEPTED_EPSG_CODES,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and publish the holdings baseline from delivered files, using each file's declared CRS.

    Publishes ``holdings_csv`` and ``seats_geojson`` as a new folder in ``versions``, unless there are no holdings.
    Rejected input is reported in ``quarantined_lines``, ``files_lacking_fields``, ``files_in_other_systems``
    and ``unreadable_values``. ``registry`` is only used to look up the eligible classes.
    """
    lines = _read_lines(spark, data_dir, delivery)
    fields = delivery.layer_fields
    parsed, field_checks = materialize_all(
        deliveries.parse_lines(lines, fields),
        deliveries.required_fields_check(lines, fields),
    )
    validated = deliveries.refuse_unusable(parsed, field_checks, accepted)
    records, subparcels = (
        deliveries.accepted_rows(validated, layer, fields).withColumnRenamed(
            "line_id", "objectid"
        )
        for layer in (PARCELS, SUBPARCELS)
    )
    with_centroids = geometry.parcel_centroids(
        geometry.reproject_from_declared_crs(records, accepted), WGS84
    )
    cleaned = with_centroids.withColumns(
        to_column_map(area_ha=finite_or_null("area_ha"))
    )
    parcels = surface.roll_up_parcels(
        cleaned, subparcels, Registry(spark, data_dir, registry).classes
    )

    folder = resolve_output_folder(spark, output_dir, "delivery_baseline")
    rejection_reasons = deliveries.rejected_lines(validated).select(
        "line_id", col("status").alias("reason")
    )
    unsupported_crs_files = deliveries.files_in_other_systems(
        parsed.where(col("layer") == PARCELS), accepted
    )
    holdings = seats.holding_baseline(parcels).select(*BASELINE_COLUMNS)
    (baseline, counts), *_ = run_concurrently(
        spark,
        lambda: materialize_with_metrics(holdings, **STAGE_COUNTS),
        lambda: write_table(
            lines.join(rejection_reasons, "line_id"), folder, "quarantined_lines"
        ),
        lambda: _report_rejected_files(
            deliveries.missing_field_messages(field_checks),
            folder,
            "files_lacking_fields",
        ),
        lambda: _report_rejected_files(
            unsupported_crs_files, folder, "files_in_other_systems"
        ),
        lambda: _report_unreadable_values(
            deliveries.unreadable_values(parsed, fields), folder
        ),
    )
    if not counts["n_holdings"]:
        log.warning(
            "The delivery has no holding; any earlier publication in %s is kept", folder
        )
    else:
        publish_baseline(baseline, folder, counts["n_holdings"], counts["n_located"])
    return baseline


def _read_lines(
    spark: SparkSession, data_dir: str, delivery: DeliverySource
) -> DataFrame:
    if delivery.folder:
        return read_delivered_files(spark, delivery.folder, delivery.epsg)
    return read_table(spark, data_dir, delivery.line_table)


def _parse_layer(
    spark: SparkSession, data_dir: str, delivery: DeliverySource, layer: str
) -> DataFrame:
    lines = _read_lines(spark, data_dir, delivery).where(col("layer") == layer)
    return materialize(
        deliveries.parse_lines(lines, {layer: delivery.layer_fields[layer]})
    )


def _ingest_layer(
    spark: SparkSession,
    data_dir: str,
    delivery: DeliverySource,
    layer: str,
    folder: str,
) -> DataFrame:
    parsed = _parse_layer(spark, data_dir, delivery, layer)
    tables = {
        f"delivered_{layer}": deliveries.accepted_rows(
            parsed, layer, delivery.layer_fields
        ),
        f"quarantined_{layer}": deliveries.rejected_lines(parsed),
    }
    write_tables(spark, folder, **tables)
    return parsed


def _report_rejected_files(files: DataFrame, folder: str, table_name: str) -> None:
    if n_files := write_table(files, folder, table_name).count():
        log.warning("%d files were refused; see %s in %s", n_files, table_name, folder)


def _report_unreadable_values(counts: DataFrame, folder: str) -> None:
    for layer, field, n_values in write_table(
        counts, folder, "unreadable_values"
    ).collect():
        log.warning(
            "%d values of %s in layer %s are unreadable", n_values, field, layer
        )
