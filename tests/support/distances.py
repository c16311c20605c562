"""NumPy reference implementation of great-circle distance."""

from __future__ import annotations

import numpy as np

from landbase.functions.sphere import EARTH_RADIUS_M


def compute_distance_m(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the haversine distance in metres between [lon, lat] points or arrays of points."""
    (lon_a, lat_a), (lon_b, lat_b) = np.radians(a).T, np.radians(b).T
    lon_term = np.sin((lon_b - lon_a) / 2)
    lat_term = np.sin((lat_b - lat_a) / 2)
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(lat_term**2 + np.cos(lat_a) * np.cos(lat_b) * lon_term**2))
    )
