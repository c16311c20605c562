"""Spark SQL expression builders for positions and great-circle distances on a sphere of mean Earth radius."""

from __future__ import annotations

import math

EARTH_RADIUS_M = 6_371_008.8

# True if both coordinates are in range; never true for null or NaN.
IS_VALID_POSITION = "(abs(lon) <= 180 AND abs(lat) <= 90)"

# Cartesian coordinates in metres, with the origin at the centre of the Earth.
GEOCENTRIC_COORDINATES = {
    "x": f"{EARTH_RADIUS_M}D * cos(radians(lat)) * cos(radians(lon))",
    "y": f"{EARTH_RADIUS_M}D * cos(radians(lat)) * sin(radians(lon))",
    "z": f"{EARTH_RADIUS_M}D * sin(radians(lat))",
}

_DIAMETER_M = 2 * EARTH_RADIUS_M


def distance_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return the haversine distance in metres between two points given in degrees; exactly 0 for equal points."""
    hav_lon, hav_lat = (
        f"pow(sin(radians(({b}) - ({a})) / 2), 2)"
        for a, b in ((lon_a, lon_b), (lat_a, lat_b))
    )
    return chord_to_arc_m(
        f"{_DIAMETER_M}D * sqrt({hav_lat} + cos(radians({lat_a})) * cos(radians({lat_b})) * {hav_lon})"
    )


def chord_to_arc_m(chord: str) -> str:
    """Convert a chord length to a great-circle distance, both in metres."""
    return f"({_DIAMETER_M}D * nanvl(asin(({chord}) / {_DIAMETER_M}D), pi() / 2))"


def arc_to_chord_m(arc: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return _DIAMETER_M * math.sin(min(arc / _DIAMETER_M, math.pi / 2))
