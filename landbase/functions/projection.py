"""Transverse Mercator projections and their inverse transform to longitude and latitude.

Uses the Krüger series as given by Karney, "Transverse Mercator with an accuracy of a few
nanometers", Journal of Geodesy 85 (2011). No datum shift is applied: ETRS89 is treated as WGS84.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WGS84, ETRS89 = 4326, 4258

_WGS84_UTM_NORTH = range(32601, 32661)
_WGS84_UTM_SOUTH = range(32701, 32761)
_ETRS89_UTM = range(25828, 25838)
PROJECTED_CRS_BY_DATUM = {
    WGS84: (*_WGS84_UTM_NORTH, *_WGS84_UTM_SOUTH),
    ETRS89: (3763, *_ETRS89_UTM),
}

_WGS84_INVERSE_FLATTENING = 298.257223563
_GRS80_INVERSE_FLATTENING = 298.257222101

# Row j holds the coefficients of n, n², ... n⁵ (n is the third flattening) in the term sin(2jθ).
_GEODETIC_TO_RECTIFYING = (
    (-3 / 2, 0, 9 / 16, 0, -3 / 32),
    (0, 15 / 16, 0, -15 / 32, 0),
    (0, 0, -35 / 48, 0, 105 / 256),
    (0, 0, 0, 315 / 512, 0),
    (0, 0, 0, 0, -693 / 1280),
)
_RECTIFYING_TO_CONFORMAL = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360, 81 / 512),
    (0, -1 / 48, -1 / 15, 437 / 1440, -46 / 105),
    (0, 0, -17 / 480, 37 / 840, 209 / 4480),
    (0, 0, 0, -4397 / 161280, 11 / 504),
    (0, 0, 0, 0, -4583 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (0, 0, 56 / 15, -136 / 35, -1262 / 105),
    (0, 0, 0, 4279 / 630, -332 / 35),
    (0, 0, 0, 0, 4174 / 315),
)


@dataclass(frozen=True)
class TransverseMercator:
    """Transverse Mercator projection parameters. Distances are in metres and angles in degrees."""

    origin_lon: float
    origin_lat: float = 0.0
    scale: float = 1.0
    false_easting: float = 0.0
    false_northing: float = 0.0
    semi_major_axis: float = 6_378_137.0
    inverse_flattening: float = _WGS84_INVERSE_FLATTENING

    def to_degrees(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert projected coordinates to longitude and latitude."""
        n = 1 / (2 * self.inverse_flattening - 1)
        radius = (
            self.scale * self.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
        )
        rectifying_origin = _add_sine_series(
            np.radians(self.origin_lat), _GEODETIC_TO_RECTIFYING, n
        )
        grid_coords = (
            rectifying_origin
            + ((y - self.false_northing) + 1j * (x - self.false_easting)) / radius
        )
        sphere_coords = _add_sine_series(grid_coords, _RECTIFYING_TO_CONFORMAL, n)
        sinh_eta = np.sinh(sphere_coords.imag)
        cos_xi = np.cos(sphere_coords.real)
        conformal_lat = np.arctan2(
            np.sin(sphere_coords.real), np.hypot(sinh_eta, cos_xi)
        )
        lon = self.origin_lon + np.degrees(np.arctan2(sinh_eta, cos_xi))
        return lon, np.degrees(
            _add_sine_series(conformal_lat, _CONFORMAL_TO_GEODETIC, n)
        )


CoordinateSystem = int | TransverseMercator

PORTUGAL_TM06 = TransverseMercator(
    origin_lon=-8.133108333,
    origin_lat=39.668258333,
    inverse_flattening=_GRS80_INVERSE_FLATTENING,
)


def get_projection(crs: CoordinateSystem) -> TransverseMercator | None:
    """Return the projection for a CRS, or ``None`` if it is geographic (already in degrees)."""
    if isinstance(crs, TransverseMercator):
        return crs
    if crs in (WGS84, ETRS89):
        return None
    if crs == 3763:
        return PORTUGAL_TM06
    if crs in _WGS84_UTM_NORTH:
        return _make_utm_projection(crs - 32600)
    if crs in _WGS84_UTM_SOUTH:
        return _make_utm_projection(crs - 32700, false_northing=10_000_000.0)
    if crs in _ETRS89_UTM:
        return _make_utm_projection(
            crs - 25800, inverse_flattening=_GRS80_INVERSE_FLATTENING
        )
    raise ValueError(
        f"Unsupported coordinate system {crs!r}: use EPSG 3763, 4258, 4326 or a UTM zone"
    )


def _make_utm_projection(zone: int, **overrides: float) -> TransverseMercator:
    return TransverseMercator(
        6.0 * zone - 183, scale=0.9996, false_easting=5e5, **overrides
    )


def _add_sine_series(angle: np.ndarray, series: tuple, n: float) -> np.ndarray:
    """Return ``angle`` plus a sine series in ``angle``, evaluated with Clenshaw's recurrence."""
    coefficients = np.array(series) @ n ** np.arange(1, 6)
    multiplier = 2 * np.cos(2 * angle)
    current = previous = 0.0
    for coefficient in coefficients[::-1]:
        current, previous = coefficient + multiplier * current - previous, current
    return angle + current * np.sin(2 * angle)
