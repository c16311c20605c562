"""A spatial grid index that turns neighbour searches on the sphere into equi-joins.

Points are binned into cubes in geocentric coordinates, so the poles and the antimeridian need no special
handling, and distances are compared as chord lengths. A *site*, at ``site_x``, ``site_y``, ``site_z``,
is indexed in one cube. A *query*, at ``x``, ``y``, ``z``, probes the eight cubes around it. Dense cubes
are subdivided into *parts*, and each part's sites are represented by their bounding box.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from landbase.functions.columns import to_column_map, named
from landbase.functions.sphere import (
    GEOCENTRIC_COORDINATES,
    chord_to_arc_m,
    arc_to_chord_m,
)
from landbase.operators.skew import lookup_join
from landbase.workspace import materialize

POSITION_COLUMNS = ("lon", "lat")
MIN_CUBE_SIDE_M = 0.001
# Prevents rounding error from pushing a point exactly on the radius outside the probed cubes.
TOLERANCE_FACTOR = 1 + 1e-6

_SITE_COORDINATES = {
    f"site_{axis}": coordinate for axis, coordinate in GEOCENTRIC_COORDINATES.items()
}


def _euclidean_norm(offset_template: str) -> str:
    offsets = map(offset_template.format, GEOCENTRIC_COORDINATES)
    return f"sqrt({' + '.join(f'({offset}) * ({offset})' for offset in offsets)})"


# Euclidean distances from a query point, in metres.
DISTANCE_TO_SITE = _euclidean_norm("{0} - site_{0}")
MIN_DISTANCE_TO_BOX = _euclidean_norm("greatest(low_{0} - {0}, {0} - high_{0}, 0)")
MAX_DISTANCE_TO_BOX = _euclidean_norm("greatest({0} - low_{0}, high_{0} - {0})")


def cube_side_for_radius(radius_m: float) -> float:
    """Return the side length at which a query's eight cubes cover the given great-circle radius."""
    return 2 * max(arc_to_chord_m(radius_m), MIN_CUBE_SIDE_M) * TOLERANCE_FACTOR


def explode_probe_cubes(queries: DataFrame, side: float) -> DataFrame:
    """Explode each query into eight ``cube`` rows that cover all points within ``side / 2`` of it."""
    indices = (
        [f"floor({axis} / {side}D - 0.5) + {step}" for step in (0, 1)]
        for axis in GEOCENTRIC_COORDINATES
    )
    cube_keys = ", ".join(f"xxhash64({', '.join(cube)})" for cube in product(*indices))
    return queries.withColumns(to_column_map(**GEOCENTRIC_COORDINATES)).selectExpr(
        "*", f"explode(array({cube_keys})) AS cube"
    )


def with_site_coordinates(points: DataFrame) -> DataFrame:
    """Add the geocentric coordinates ``site_x``, ``site_y`` and ``site_z`` to each point."""
    return points.withColumns(to_column_map(**_SITE_COORDINATES))


def with_cube_key(sites: DataFrame, side: float) -> DataFrame:
    """Add the key of the ``cube`` that contains each site."""
    return sites.withColumns(
        to_column_map(cube=cube_key(*_SITE_COORDINATES, side=side))
    )


def cube_key(*coordinates: str, side: float) -> str:
    """Return a SQL expression for the hash key of the cube that contains a point."""
    return f"xxhash64({', '.join(f'floor({coordinate} / {side}D)' for coordinate in coordinates)})"


def split_sparse_and_dense(
    sites: DataFrame, side: float, dense_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split sites into (sparse, dense) by whether their ``cube`` has more than ``dense_threshold`` sites.

    The dense result is None if no cube is dense or ``side`` is below the minimum cube size.
    """
    indexed = with_cube_key(sites, side)
    dense_cubes = indexed.groupBy("cube").count().where(f"count > {dense_threshold}")
    if side < MIN_CUBE_SIDE_M or dense_cubes.isEmpty():
        return indexed, None
    dense_cubes = materialize(dense_cubes)
    sparse, dense = (
        lookup_join(indexed, dense_cubes, ["cube"], how)
        for how in ("left_anti", "left_semi")
    )
    return sparse, materialize(dense)


def compute_part_boxes(sites: DataFrame, side: float, part_side: float) -> DataFrame:
    """Compute the minimum bounding box and site count for each ``part`` of each ``cube``."""
    lower_bounds = {
        f"low_{axis}": f"min(site_{axis})" for axis in GEOCENTRIC_COORDINATES
    }
    upper_bounds = {
        f"high_{axis}": f"max(site_{axis})" for axis in GEOCENTRIC_COORDINATES
    }
    parts = sites.groupBy(
        *named(
            cube=cube_key(*_SITE_COORDINATES, side=side),
            part=cube_key(*_SITE_COORDINATES, side=part_side),
        )
    )
    return parts.agg(*named(**lower_bounds, **upper_bounds, n_sites="count(*)"))


def filter_within_distance(pairs: DataFrame, max_chord_m: str) -> DataFrame:
    """Keep pairs whose chord distance is at most ``max_chord_m`` and add the great-circle ``distance_m``."""
    matches = pairs.where(f"{DISTANCE_TO_SITE} <= {max_chord_m}").withColumns(
        to_column_map(distance_m=chord_to_arc_m(DISTANCE_TO_SITE))
    )
    return matches.drop("cube", *GEOCENTRIC_COORDINATES, *_SITE_COORDINATES)
