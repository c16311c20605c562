"""Helpers for building test rows and writing them as small Parquet datasets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_SHAPE_TYPE = pa.list_(pa.list_(pa.list_(pa.list_(_NUMBER))))
_PIECE_FIELDS = {"subparcela": _TEXT, "ocsolo": _TEXT, "areaha": _NUMBER}
_PIECES_TYPE = pa.list_(pa.struct(_PIECE_FIELDS))
_LAND_FIELDS = {
    "itemid": _TEXT,
    "decnif_num": _ID,
    "area_ha": _NUMBER,
    "freguesia_1": _TEXT,
    "concelho_1": _TEXT,
}
_PARCEL_FIELDS = {
    **_LAND_FIELDS,
    "decnome": _TEXT,
    "numero_txt": _TEXT,
    "geom": _SHAPE_TYPE,
}

TABLE_SCHEMAS = {
    "parcels": {"objectid": _ID, **_PARCEL_FIELDS},
    "subparcels": {"objectid": _ID, "itemid_txt": _TEXT, **_PIECE_FIELDS},
    "cover_classes": {
        "cover_label": _TEXT,
        "eligible": pa.bool_(),
        "doubtful": pa.bool_(),
        "crop_group": _TEXT,
    },
    "past_parcels": {
        "record_id": _ID,
        "edition": pa.int32(),
        **_LAND_FIELDS,
        "pieces": _PIECES_TYPE,
    },
    "registry_edits": {
        "edit_id": _ID,
        "edited_at": _INSTANT,
        "received_at": _INSTANT,
        "edit_kind": _TEXT,
        "parent_itemid": _TEXT,
        **_PARCEL_FIELDS,
        "pieces": _PIECES_TYPE,
    },
    "export_lines": {
        "line_id": _ID,
        "file_name": _TEXT,
        "layer": _TEXT,
        "epsg": pa.int32(),
        "line_text": _TEXT,
    },
    "platform_plots": {
        "plot_ref": _TEXT,
        "farm_code": _TEXT,
        "tax_ref": _TEXT,
        "farmer": _TEXT,
        "parish_name": _TEXT,
        "municipality_name": _TEXT,
        "plot_ha": _NUMBER,
        "farmed_ha": _NUMBER,
        "lon": _NUMBER,
        "lat": _NUMBER,
        "visited_on": pa.date32(),
    },
    "farm_links": {
        "link_id": _ID,
        "farm_code": _TEXT,
        "decnif_num": _ID,
        "same_farm": pa.bool_(),
    },
    "wells": {
        "well_id": _ID,
        "decnif_num": _ID,
        "well_kind": _TEXT,
        "depth_m": _NUMBER,
        "municipality": _TEXT,
        "lon": _NUMBER,
        "lat": _NUMBER,
    },
    "well_samples": {
        "sample_id": _ID,
        "well_id": _ID,
        "sampled_at": _INSTANT,
        "received_at": _INSTANT,
        "nitrate_mg_l": _NUMBER,
    },
    "greenhouses": {
        "greenhouse_id": _ID,
        "mapped_on": pa.date32(),
        "geom": _SHAPE_TYPE,
    },
    "herd_declarations": {
        "declaration_id": _ID,
        "decnif_num": _ID,
        "ref_year": pa.int32(),
        "species": _TEXT,
        "heads": pa.int32(),
        "livestock_units": _NUMBER,
        "declared_at": _INSTANT,
    },
}


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``folder``. Omitted tables are empty and missing fields are null."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[table_name])), path
    )


def make_rows(
    fields: str, records: Iterable[tuple], id_column: str | None = None, **constants
) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``fields``, adding constants and optional sequential IDs."""
    rows = [dict(zip(fields.split(), row, strict=True)) | constants for row in records]
    return (
        [row | {id_column: index} for index, row in enumerate(rows)]
        if id_column
        else rows
    )


def ring(*vertices: tuple[float, float]) -> list[list[float]]:
    """Build a closed ring from the given vertices."""
    return [[float(x), float(y)] for x, y in (*vertices, vertices[0])]


def make_rectangle(
    x: float, y: float, width: float, height: float
) -> list[list[float]]:
    """Build an anticlockwise rectangular ring with its lower-left corner at (x, y)."""
    return ring((x, y), (x + width, y), (x + width, y + height), (x, y + height))


def timestamp_at_day(day_offset: float) -> datetime:
    """Return the UTC timestamp ``day_offset`` days after 1 March 2026."""
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(days=day_offset)
