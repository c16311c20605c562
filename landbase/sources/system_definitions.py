"""Identify a coordinate reference system (CRS) from its well-known text (WKT) definition, regardless of its name."""

from __future__ import annotations

import math
import re

from landbase.functions.projection import (
    ETRS89,
    PROJECTED_CRS_BY_DATUM,
    WGS84,
    get_projection,
)

# Names used by WKT1, WKT2 and their dialects, normalized to lowercase letters and digits.
_DATUM_PATTERNS = {
    ETRS89: "d?(etrs|europeanterrestrialreferencesystem)(19)?89(ensemble)?",
    WGS84: "d?(wgs|worldgeodeticsystem)(19)?84(ensemble)?",
}
_PARAMETER_ALIASES = {
    "origin_lat": ("latitudeoforigin", "latitudeofnaturalorigin"),
    "origin_lon": ("centralmeridian", "longitudeofnaturalorigin"),
    "scale": ("scalefactor", "scalefactoratnaturalorigin"),
    "false_easting": ("falseeasting",),
    "false_northing": ("falsenorthing",),
}

# Tools write parameters at different precisions. 1e-8 degrees is about one millimetre.
_TOLERANCE = 1e-8


def defined_epsg(definition: str) -> int | None:
    """Return the EPSG code of the supported CRS matching the WKT's datum, units, projection and parameters, or None."""

    def parse_nodes(keyword: str) -> list[tuple[str, float]]:
        matches = re.findall(
            rf'(?i)\b(?:{keyword})\[\s*"([^"]*)"(?:\s*,\s*([-+]?\d*\.?\d+(?:E[-+]?\d+)?))?',
            definition,
        )
        return [
            (re.sub("[^a-z0-9]", "", name.lower()), float(number or "nan"))
            for name, number in matches
        ]

    datum_name = "".join(name for name, _ in parse_nodes("DATUM|ENSEMBLE"))
    datum = next(
        (
            code
            for code, pattern in _DATUM_PATTERNS.items()
            if re.fullmatch(pattern, datum_name)
        ),
        None,
    )
    non_metre_factors = [factor for _, factor in parse_nodes(r"\w*UNIT") if factor != 1]
    is_in_degrees = non_metre_factors and all(
        _is_close(factor, math.radians(1)) for factor in non_metre_factors
    )
    if (
        datum is None
        or not is_in_degrees
        or any(longitude != 0 for _, longitude in parse_nodes("PRIMEM"))
    ):
        return None
    if re.match(r"(?i)\s*GEOGCR?S\[", definition):
        return datum
    if [name for name, _ in parse_nodes("PROJECTION|METHOD")] != ["transversemercator"]:
        return None

    wkt_params = dict(parse_nodes("PARAMETER"))
    params = {
        field: wkt_params[name]
        for field, names in _PARAMETER_ALIASES.items()
        for name in names
        if name in wkt_params
    }
    for code in PROJECTED_CRS_BY_DATUM[datum]:
        if all(
            _is_close(getattr(get_projection(code), field), params.get(field, math.nan))
            for field in _PARAMETER_ALIASES
        ):
            return code
    return None


def _is_close(a: float, b: float) -> bool:
    return abs(a - b) < _TOLERANCE
