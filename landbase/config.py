"""Run configuration: table names, source field mappings and eligible land-cover classes."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import asdict, dataclass, is_dataclass, replace
from pathlib import Path
from typing import Any

CURRENT_EDITION = 2026

PARCELS, SUBPARCELS = "parcels", "subparcels"

# Land-cover labels that count as utilised agricultural area (UAA) under the standard method.
ELIGIBLE_CLASSES = (
    "Cabeceiras e áreas envolventes",
    "Culturas frutícolas",
    "Culturas permanentes a evidenciar",
    "Culturas protegidas",
    "Culturas Temporárias",
    "Misto de culturas permanentes",
    "Olival",
    "Outras culturas permanentes",
    "Pequenos Frutos",
    "PPE-AR: Prado e Pastagem Arbustiva",
    "PPE-PP: Prado e Pastagem Permanente",
    "PPE-PL: Prado e Pastagem Permanente Prática Local",
    "Sobcoberto Misto",
    "Vinha",
)

# Baseline columns in published order, mapped to their names in the CSV and GeoJSON exports.
PUBLISHED_COLUMN_NAMES = {
    "holding_id": "decnif",
    "holding_name": "decnome",
    "uaa_ha": "SA_total_ha",
    "area_ha": "area_total_ha",
    "non_uaa_ha": "area_nao_SA_ha",
    "uaa_pct": "pct_SA",
    "n_parcels": "n_parcelas",
    "n_uaa_parcels": "n_parcelas_SA",
    "n_subparcels": "n_subparcelas",
    "n_uaa_subparcels": "n_subparcelas_SA",
    "seat_parish": "freg_sede",
    "seat_parish_uaa_ha": "SA_freg_sede_ha",
    "seat_parish_area_ha": "area_freg_sede_ha",
    "seat_parish_n_parcels": "n_parc_freg_sede",
    "seat_parcel_id": "parcela_sede",
    "seat_parcel_label": "nome_parcela_sede",
    "seat_parcel_uaa_ha": "SA_parcela_sede_ha",
    "seat_parcel_area_ha": "area_parcela_sede_ha",
    "lat": "lat",
    "lon": "lon",
}
BASELINE_COLUMNS = tuple(PUBLISHED_COLUMN_NAMES)


@dataclass(frozen=True)
class ParcelFields:
    """Source field name for each canonical parcel column."""

    parcel_id: str = "itemid"
    holding_id: str = "decnif_num"
    holding_name: str = "decnome"
    parcel_label: str = "numero_txt"
    area_ha: str = "area_ha"
    parish: str = "freguesia_1"
    municipality: str = "concelho_1"


@dataclass(frozen=True)
class SubparcelFields:
    """Source field name for each canonical sub-parcel column."""

    parcel_id: str = "itemid_txt"
    subparcel_id: str = "subparcela"
    land_cover: str = "ocsolo"
    sub_area_ha: str = "areaha"


@dataclass(frozen=True)
class PlotFields:
    """Source field name for each canonical column of a monitoring platform's plots."""

    parcel_id: str = "plot_ref"
    farm_code: str = "farm_code"
    tax_ref: str = "tax_ref"
    holding_name: str = "farmer"
    parish: str = "parish_name"
    municipality: str = "municipality_name"
    area_ha: str = "plot_ha"
    uaa_ha: str = "farmed_ha"
    lon: str = "lon"
    lat: str = "lat"


# Field names as they appear in the registry's own exports; stored tables use lower case.
DELIVERED_PARCEL_FIELDS = ParcelFields(
    parcel_id="itemId",
    holding_id="DecNIF_num",
    holding_name="DecNome",
    parcel_label="Numero_txt",
    area_ha="Area_ha",
    parish="Freguesia_1",
    municipality="Concelho_1",
)
DELIVERED_SUBPARCEL_FIELDS = SubparcelFields(
    parcel_id="itemId_txt",
    subparcel_id="SubParcela",
    land_cover="OcSolo",
    sub_area_ha="AreaHa",
)


@dataclass(frozen=True)
class RegistrySource:
    """Configuration for a parcel registry, with a parcel geometry layer and a sub-parcel land-cover layer.

    ``row_id_field`` defines the source row order, used to resolve duplicate parcel keys; if unset,
    rows are numbered in file order. ``eligible_classes`` overrides the eligibility stored in
    ``class_table``, which then need not exist. If neither is set, the standard classes are eligible.

    Set ``holding_key_type`` to 'string' for holding keys such as PT123, which the baseline and its exports
    support. ``epsg`` is the fallback CRS for layers that do not declare one. Disabling ``multi_line_csv``
    skips the detection scan, and is only safe for well-formed text with no line breaks inside values.
    ``decimal_comma`` accepts numbers written as 1,5.
    """

    name: str = "registry"
    edition: int = CURRENT_EDITION
    parcel_layer: str = PARCELS
    subparcel_layer: str = SUBPARCELS
    parcel_fields: ParcelFields = ParcelFields()
    subparcel_fields: SubparcelFields = SubparcelFields()
    geometry_field: str = "geom"
    row_id_field: str | None = "objectid"
    epsg: int = 3763
    class_table: str | None = "cover_classes"
    eligible_classes: tuple[str, ...] | None = None
    holding_key_type: str = "bigint"
    multi_line_csv: bool = True
    decimal_comma: bool = False


@dataclass(frozen=True)
class PlatformSource:
    """Configuration for a platform's plot table (point locations with precomputed UAA) and its crosswalk table."""

    name: str = "platform"
    plot_table: str = "platform_plots"
    link_table: str = "farm_links"
    plot_fields: PlotFields = PlotFields()
    decimal_comma: bool = False


@dataclass(frozen=True)
class DeliverySource:
    """Configuration for layers delivered as newline-delimited GeoJSON Features.

    Lines are read from ``line_table`` unless ``folder`` is set. That folder holds each layer's files
    under ``parcels`` and ``subparcels``, in the CRS given by ``epsg``. Batch jobs also accept
    ``.geojson`` files with a single FeatureCollection, whose ``crs`` member overrides ``epsg``.
    """

    line_table: str = "export_lines"
    folder: str | None = None
    epsg: int | None = None
    parcel_fields: ParcelFields = DELIVERED_PARCEL_FIELDS
    subparcel_fields: SubparcelFields = DELIVERED_SUBPARCEL_FIELDS

    @property
    def layer_fields(self) -> dict[str, dict[str, str]]:
        """Mapping from canonical column to GeoJSON property, for each layer."""
        return {
            PARCELS: asdict(self.parcel_fields),
            SUBPARCELS: asdict(self.subparcel_fields),
        }


LandSource = RegistrySource | PlatformSource

REGISTRY = RegistrySource()
PLATFORM = PlatformSource()
DELIVERIES = DeliverySource()
LAND_SOURCES = (REGISTRY, PLATFORM)


@dataclass(frozen=True)
class Settings:
    """Source configuration for a zone. ``priority`` lists the land sources to integrate, highest priority first."""

    registry: RegistrySource = REGISTRY
    platform: PlatformSource = PLATFORM
    delivery: DeliverySource = DELIVERIES
    priority: tuple[str, ...] = ("registry", "platform")

    def __post_init__(self) -> None:
        if not self.priority or not set(self.priority) <= {"registry", "platform"}:
            raise ValueError(
                f"priority lists 'registry', 'platform' or both, not {self.priority}"
            )

    @property
    def sources(self) -> tuple[LandSource, ...]:
        """The land sources in priority order."""
        return tuple(getattr(self, name) for name in self.priority)


def load_settings(path: str | Path) -> Settings:
    """Return the default settings with the overrides from a TOML file applied."""
    return _apply_overrides(
        Settings(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def _apply_overrides(defaults: Any, overrides: Mapping[str, Any]) -> Any:
    if unknown_keys := sorted(overrides.keys() - vars(defaults).keys()):
        raise ValueError(
            f"unknown settings {unknown_keys}; the known ones here are {list(vars(defaults))}"
        )
    changes = {}
    for name, value in overrides.items():
        default = getattr(defaults, name)
        if is_dataclass(default) != isinstance(value, Mapping):
            raise ValueError(
                f"{name} must {'' if is_dataclass(default) else 'not '}be a section"
            )
        if is_dataclass(default):
            changes[name] = _apply_overrides(default, value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes)
