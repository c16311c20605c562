"""Lazily loaded input tables of a data folder, validated and mapped to canonical column names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from landbase.config import (
    ELIGIBLE_CLASSES,
    LAND_SOURCES,
    PLATFORM,
    REGISTRY,
    LandSource,
    PlatformSource,
    RegistrySource,
)
from landbase.functions.columns import to_column_map, named
from landbase.functions.numbers import round_hectares
from landbase.functions.projection import get_projection
from landbase.operators import geometry, integration, seats, surface
from landbase.operators.conform import conform_columns, require_fields
from landbase.operators.editions import EDITION_PARCEL_COLUMNS, build_edition_parcels
from landbase.operators.seat_positions import build_baseline_with_deferred_positions
from landbase.operators.surface import DuplicateKeyPolicy
from landbase.sources.fingerprints import fingerprint
from landbase.sources.layers import (
    SpatialLayer,
    list_layer_files,
    open_spatial_layer,
    read_table,
    scan_attribute_layer,
)
from landbase.sources.snapshots import (
    SNAPSHOT_COLUMNS,
    read_snapshot_parts,
    write_snapshot,
)
from landbase.sources.tables import read_archive, read_classes

Requirement = tuple[str, DataFrame, list[str]]


@dataclass(frozen=True)
class Registry:
    """Reader for a parcel registry in a data folder."""

    spark: SparkSession
    data_dir: str
    source: RegistrySource = REGISTRY

    @cached_property
    def spatial_layer(self) -> SpatialLayer:
        """The parcel layer, with its declared metadata and read errors."""
        layer = self.source.parcel_layer
        fields = list(self._parcel_mapping.values())
        return open_spatial_layer(
            self.spark, self.data_dir, layer, fields_if_empty=fields, **self._scan
        )

    @cached_property
    def parcel_layer(self) -> DataFrame:
        """The raw parcel layer."""
        return self.spatial_layer.table()

    @cached_property
    def epsg(self) -> int:
        """The EPSG code declared by the parcel layer, falling back to the configured one."""
        return self.spatial_layer.epsg(default=self.source.epsg)

    @cached_property
    def subparcel_layer(self) -> DataFrame:
        """The raw land-cover layer, without geometry."""
        layer = self.source.subparcel_layer
        fields = list(self._subparcel_mapping.values())
        return scan_attribute_layer(
            self.spark, self.data_dir, layer, fields_if_empty=fields, **self._scan
        )

    @cached_property
    def records(self) -> DataFrame:
        """Every row of the parcel layer: ``objectid``, the parcel attributes and ``geom``."""
        return self.as_records(self.parcel_layer)

    @cached_property
    def subparcels(self) -> DataFrame:
        """Every row of the land-cover layer: ``objectid`` and the sub-parcel attributes."""
        require_fields([self._subparcel_requirement()])
        return conform_columns(
            self.subparcel_layer,
            self._subparcel_mapping,
            decimal_comma=self.source.decimal_comma,
        )

    @cached_property
    def classes(self) -> DataFrame:
        """The reviewed land-cover classes: ``cover_label``, ``eligible``, ``doubtful`` and ``crop_group``."""
        configured = self.source.eligible_classes
        if configured is None and self.source.class_table:
            return read_classes(self.spark, self.data_dir, self.source.class_table)
        labels = lit(
            sorted(set(ELIGIBLE_CLASSES if configured is None else configured))
        ).cast("array<string>")
        return self.spark.range(1, numPartitions=1).select(
            *named(
                cover_label=explode(labels),
                eligible="true",
                doubtful="false",
                crop_group=lit(None).cast("string"),
            )
        )

    def as_records(self, df: DataFrame) -> DataFrame:
        """Validate the parcel layer's schema and map the given rows of it to canonical column names."""
        require_fields([self._parcel_requirement()])
        types = {"holding_id": self.source.holding_key_type}
        return conform_columns(
            df,
            self._parcel_mapping,
            types=types,
            decimal_comma=self.source.decimal_comma,
        )

    def requirements(self) -> list[Requirement]:
        """Return each layer with its required fields."""
        return [self._parcel_requirement(), self._subparcel_requirement()]

    def attribute_layers(self) -> dict[str, DataFrame]:
        """Return both raw layers keyed by name, without row ids or geometry."""
        technical_cols = (self._row_id, self.source.geometry_field, *SNAPSHOT_COLUMNS)
        return {
            self.source.parcel_layer: self.parcel_layer.drop(*technical_cols),
            self.source.subparcel_layer: self.subparcel_layer.drop(*technical_cols),
        }

    def write_snapshot(self, folder: str) -> dict[str, DataFrame]:
        """Write both layers and the class list under the standard names, and return the written tables."""
        require_fields(self.requirements())
        return write_snapshot(
            self.records, self.subparcels, self.classes, self.epsg, folder
        )

    def fingerprint(self, *tables: str) -> str:
        """Fingerprint the config, the class list and the files of ``tables`` (both layers by default)."""
        source = self.source
        class_tables = (
            [source.class_table]
            if source.eligible_classes is None and source.class_table
            else []
        )
        table_names = [
            *(tables or (source.parcel_layer, source.subparcel_layer)),
            *class_tables,
        ]
        paths = [
            path
            for name in table_names
            for path in list_layer_files(self.spark, self.data_dir, name)
        ]
        return fingerprint(self.spark, paths, repr(source))

    def metric_records(self) -> DataFrame:
        """Return the records for measurements in metres, raising if the layer is in degrees."""
        if get_projection(self.epsg) is None:
            raise ValueError(
                f"Layer {self.source.parcel_layer} is in degrees; this job needs metres"
            )
        return self.records

    def located_records(self) -> DataFrame:
        """Return the records with each geometry replaced by its centroid."""
        return geometry.parcel_centroids(self.records, self.epsg)

    def bare_parcels(self) -> DataFrame:
        """Return one row per parcel key with its attributes and position, but no land cover."""
        return surface.deduplicate_records(self.located_records())

    def parcels(
        self,
        duplicate_policy: DuplicateKeyPolicy = DuplicateKeyPolicy.MULTIPLY,
        **options,
    ) -> DataFrame:
        """Validate both layers and return one row per parcel key with its UAA and position."""
        require_fields(self.requirements())
        parts = self._snapshot_parts or [(self.located_records(), self.subparcels)]
        rollups = (
            surface.roll_up_parcels(*part, self.classes, duplicate_policy, **options)
            for part in parts
        )
        return reduce(DataFrame.union, rollups)

    def baseline(self, late_shapes: bool = False) -> DataFrame:
        """Return one row per holding. With ``late_shapes``, reproject only the geometries that locate a seat."""
        if late_shapes and not self._snapshot_parts:
            require_fields(self.requirements())
            unlocated_parcels = surface.roll_up_parcels(
                self.records, self.subparcels, self.classes
            )
            return build_baseline_with_deferred_positions(
                unlocated_parcels, self.records, self.epsg
            )
        return seats.holding_baseline(self.parcels())

    @cached_property
    def _snapshot_parts(self) -> list[tuple[DataFrame, DataFrame]]:
        return read_snapshot_parts(self.spark, self.data_dir, self.source)

    @property
    def _scan(self) -> dict:
        row_number_col = None if self.source.row_id_field else self._row_id
        options = {
            name: getattr(self.source, name)
            for name in ("geometry_field", "multi_line_csv")
        }
        return {**options, "number_as": row_number_col}

    @property
    def _row_id(self) -> str:
        return self.source.row_id_field or "_row_no"

    @property
    def _parcel_mapping(self) -> dict[str, str]:
        fields = asdict(self.source.parcel_fields)
        return {"objectid": self._row_id, **fields, "geom": self.source.geometry_field}

    @property
    def _subparcel_mapping(self) -> dict[str, str]:
        return {"objectid": self._row_id, **asdict(self.source.subparcel_fields)}

    def _parcel_requirement(self) -> Requirement:
        return (
            self.source.parcel_layer,
            self.parcel_layer,
            list(self._parcel_mapping.values()),
        )

    def _subparcel_requirement(self) -> Requirement:
        required = list(self._subparcel_mapping.values())
        return self.source.subparcel_layer, self.subparcel_layer, required


@dataclass(frozen=True)
class Editions:
    """Reader for a registry's current edition and its earlier, archived editions."""

    current: Registry

    @cached_property
    def archive(self) -> DataFrame:
        """The archived records, excluding any from the current edition's year or later."""
        records = read_archive(self.current.spark, self.current.data_dir)
        return records.where(col("edition") < self.current.source.edition)

    def years(self) -> list[int]:
        """Return the edition years in ascending order."""
        archived = self.archive.select("edition").distinct().collect()
        return sorted([self.current.source.edition, *(row.edition for row in archived)])

    def records(self) -> DataFrame:
        """Return the parcel records of all editions."""
        return self._with_current(self.archive.drop("pieces"), self.current.records)

    def subparcels(self) -> DataFrame:
        """Return the sub-parcels of all editions."""
        archived = surface.explode_pieces(
            self.archive.select("edition", "parcel_id", "pieces")
        )
        return self._with_current(archived, self.current.subparcels)

    def parcels(self) -> DataFrame:
        """Return one row per edition and parcel key, with UAA computed from the current class list."""
        archived = build_edition_parcels(self.archive, self.current.classes)
        return self._with_current(
            archived.select(*EDITION_PARCEL_COLUMNS), self.current.parcels()
        )

    def _with_current(self, archived: DataFrame, current: DataFrame) -> DataFrame:
        current_with_edition = current.withColumn(
            "edition", lit(self.current.source.edition)
        )
        return archived.unionByName(current_with_edition.select(*archived.columns))


@dataclass(frozen=True)
class Platform:
    """Reader for a monitoring platform's export in a data folder."""

    spark: SparkSession
    data_dir: str
    source: PlatformSource = PLATFORM

    @cached_property
    def plot_table(self) -> DataFrame:
        """The raw plot table."""
        return read_table(self.spark, self.data_dir, self.source.plot_table)

    @cached_property
    def plots(self) -> DataFrame:
        """Every plot row with canonical column names, without deduplication or key cleaning."""
        require_fields([self._plot_requirement()])
        mapping = asdict(self.source.plot_fields)
        return conform_columns(
            self.plot_table,
            mapping,
            clean_keys=False,
            decimal_comma=self.source.decimal_comma,
        )

    @cached_property
    def link_table(self) -> DataFrame:
        """The raw table of manual review decisions on farm-to-holding links."""
        return read_table(self.spark, self.data_dir, self.source.link_table)

    @cached_property
    def links(self) -> DataFrame:
        """The review decisions: ``link_id``, ``farm_code``, ``holding_id`` and ``same_farm``."""
        mapping = {
            "link_id": "link_id",
            "farm_code": "farm_code",
            "holding_id": "decnif_num",
        }
        types = {"link_id": "bigint", "same_farm": "boolean"}
        return conform_columns(
            self.link_table, mapping | {"same_farm": "same_farm"}, types=types
        )

    def requirements(self) -> list[Requirement]:
        """Return each table with its required fields."""
        link_fields = ["link_id", "farm_code", "decnif_num", "same_farm"]
        return [
            self._plot_requirement(),
            (self.source.link_table, self.link_table, link_fields),
        ]

    def harmonised(self) -> DataFrame:
        """Return one row per plot, mapped to the registry's schema and holding ids."""
        require_fields(self.requirements())
        return integration.harmonize_source(
            self.plots, integration.build_crosswalk(self.links)
        )

    def parcels(self) -> DataFrame:
        """Return the harmonised plots with fixed-precision areas, compatible with registry parcels."""
        rounded_areas = {
            "area_ha": round_hectares("area_ha"),
            "uaa_ha": f"coalesce({round_hectares('uaa_ha')}, 0)",
        }
        return self.harmonised().withColumns(to_column_map(**rounded_areas))

    def _plot_requirement(self) -> Requirement:
        required = list(asdict(self.source.plot_fields).values())
        return self.source.plot_table, self.plot_table, required


@dataclass(frozen=True)
class HoldingUniverse:
    """A data folder's land sources, highest priority first, merged into one set of holdings."""

    spark: SparkSession
    data_dir: str
    sources: Sequence[LandSource] = LAND_SOURCES

    @property
    def names(self) -> list[str]:
        """The source names in priority order."""
        return [source.name for source in self.sources]

    @cached_property
    def opened(self) -> list[Registry | Platform]:
        """One reader per source, in priority order."""
        reader_classes = {RegistrySource: Registry, PlatformSource: Platform}
        return [
            reader_classes[type(source)](self.spark, self.data_dir, source)
            for source in self.sources
        ]

    @cached_property
    def parcels_by_source(self) -> dict[str, DataFrame]:
        """The parcels keyed by source name. All source schemas are validated first."""
        if len(set(filter(str.isidentifier, self.names))) < len(self.names):
            raise ValueError(
                f"Sources need different names that can be part of a column name: {self.names}"
            )
        require_fields(
            requirement
            for reader in self.opened
            for requirement in reader.requirements()
        )
        return {reader.source.name: reader.parcels() for reader in self.opened}

    def parcels(self) -> DataFrame:
        """Return each holding's parcels from the highest-priority source that contains the holding."""
        return integration.integrate_sources(self.parcels_by_source)

    def baseline(self, late_shapes: bool = False) -> DataFrame:
        """Return one row per holding across all sources. See ``Registry.baseline`` for ``late_shapes``."""
        parcels = self.parcels_by_source
        if not late_shapes:
            return integration.integrated_baseline(parcels)

        def build_source_baseline(reader: Registry | Platform) -> DataFrame:
            name = reader.source.name
            has_geometry = isinstance(reader, Registry)
            holdings = (
                reader.baseline(late_shapes)
                if has_geometry
                else seats.holding_baseline(parcels[name])
            )
            return holdings.select(lit(name).alias("source"), "*")

        return integration.keep_best_source(
            reduce(DataFrame.unionByName, map(build_source_baseline, self.opened)),
            self.names,
        )
