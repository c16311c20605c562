"""Helpers for writing layers in desktop GIS export formats."""

from __future__ import annotations

import csv
import json
from collections.abc import Mapping, Sequence
from pathlib import Path


def as_feature(row: Mapping) -> dict:
    """Convert a row to a GeoJSON Feature, using Polygon for single-part geometries."""
    geometry, polygons = None, row.get("geom")
    if polygons and len(polygons) == 1:
        geometry = {"type": "Polygon", "coordinates": polygons[0]}
    elif polygons:
        geometry = {"type": "MultiPolygon", "coordinates": polygons}
    properties = {name: value for name, value in row.items() if name != "geom"}
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def export_layer(
    path: Path, rows: Sequence[Mapping], column_mapping: Mapping[str, str] | None = None
) -> None:
    """Write rows in the format given by the file extension, dropping ``objectid`` and applying ``column_mapping``."""
    column_mapping = column_mapping or {}
    rows = [
        {
            column_mapping.get(name, name): row[name]
            for name in row
            if name != "objectid"
        }
        for row in rows
    ]
    with path.open(
        "w", encoding="utf-8-sig" if path.suffix == ".csv" else "utf-8", newline=""
    ) as file:
        if path.suffix == ".csv":
            csv.writer(file).writerows([list(rows[0]), *(row.values() for row in rows)])
        elif path.suffix == ".geojson":
            json.dump(
                {"type": "FeatureCollection", "features": list(map(as_feature, rows))},
                file,
                indent=2,
            )
        else:
            file.writelines(json.dumps(as_feature(row)) + "\n" for row in rows)
