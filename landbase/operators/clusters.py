"""Density-based clustering (DBSCAN) of holding seats, with ties broken by the smallest id.

Space is divided into *patches*, grid cubes half a radius wide. All seats in a patch are neighbours, so
connected components run on a graph of patches rather than seats, and a seat reaches at most 125 patches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from landbase.functions.columns import to_column_map, named
from landbase.functions.sphere import GEOCENTRIC_COORDINATES
from landbase.operators.components import connected_components
from landbase.operators.cubes import POSITION_COLUMNS, cube_key, cube_side_for_radius
from landbase.operators.export import located_holdings
from landbase.operators.skew import lookup_join
from landbase.operators.surroundings import aggregate_within_radius
from landbase.workspace import materialize

# Partition by grid cells of about 10 km, so most clusters are resolved in the first iteration.
_REGION_KEY = "xxhash64(floor(lon * 10), floor(lat * 10))"


def cluster_seats(
    baseline: DataFrame, radius_m: float = 150, min_neighbours: int = 5
) -> DataFrame:
    """Return ``n_neighbours``, ``seat_role`` and ``cluster_id`` for each located holding.

    A 'core' seat has at least ``min_neighbours`` seats within the radius, including itself. Neighbouring
    core seats share a cluster, identified by its smallest core holding id. A 'border' seat is assigned
    the smallest cluster id among its core neighbours. All other seats are 'noise'.
    """
    is_core = f"n_neighbours >= {min_neighbours}"
    seats = materialize(
        located_holdings(baseline).select("holding_id", *POSITION_COLUMNS)
    )
    positions = materialize(_count_neighbours(seats, radius_m))
    core_positions = positions.where(is_core)
    nearby_patches = materialize(
        _join_nearby_core_patches(positions, core_positions, radius_m)
    )
    edges = (
        nearby_patches.where(is_core)
        .select(*named(a="own_patch", b="patch", region=_REGION_KEY))
        .distinct()
    )

    candidates = lookup_join(
        nearby_patches, _assign_patch_clusters(edges, core_positions), ["patch"]
    )
    assignments = candidates.groupBy(*POSITION_COLUMNS, "n_neighbours").agg(
        *named(cluster_id="min(cluster_id)")
    )
    role = f"CASE WHEN {is_core} THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END"
    return lookup_join(seats, assignments, POSITION_COLUMNS).select(
        "holding_id", "n_neighbours", *named(seat_role=role), "cluster_id"
    )


def _count_neighbours(seats: DataFrame, radius_m: float) -> DataFrame:
    """Return ``n_neighbours``, ``patch`` and the smallest holding id (``first_id``) per distinct position."""
    positions = seats.groupBy(*POSITION_COLUMNS).agg(
        *named(n_seats="count(*)", first_id="min(holding_id)")
    )
    positions = materialize(positions)
    neighbour_counts = aggregate_within_radius(
        positions, positions, radius_m, {"n_neighbours": "sum(n_seats)"}
    )
    return (
        neighbour_counts.unionByName(positions, allowMissingColumns=True)
        .groupBy(*POSITION_COLUMNS)
        .agg(*named(first_id="min(first_id)", n_neighbours="sum(n_neighbours)"))
        .withColumns(
            to_column_map(
                patch=cube_key(
                    *GEOCENTRIC_COORDINATES.values(),
                    side=cube_side_for_radius(radius_m) / 4,
                )
            )
        )
    )


def _join_nearby_core_patches(
    positions: DataFrame, core_positions: DataFrame, radius_m: float
) -> DataFrame:
    """Left join each position to every ``patch`` that has a core seat within the radius."""
    aggs = {"patches": "collect_set(patch)"}
    sites = core_positions.select(*POSITION_COLUMNS, "patch")
    patch_sets = aggregate_within_radius(
        positions, sites, radius_m, aggs, owner="patch", every_point=False
    )
    return positions.join(patch_sets, list(POSITION_COLUMNS), "left").select(
        *POSITION_COLUMNS,
        "n_neighbours",
        *named(own_patch="patch", patch="explode_outer(patches)"),
    )


def _assign_patch_clusters(edges: DataFrame, core_positions: DataFrame) -> DataFrame:
    """Return the ``cluster_id`` of each ``patch`` that contains a core seat."""
    components = connected_components(edges, near="region").withColumnRenamed(
        "node", "patch"
    )
    min_ids = core_positions.groupBy("patch").agg(*named(first_id="min(first_id)"))
    patches = materialize(components.join(min_ids, "patch"))
    cluster_ids = patches.groupBy("component").agg(*named(cluster_id="min(first_id)"))
    return lookup_join(patches, cluster_ids, ["component"]).select(
        "patch", "cluster_id"
    )
