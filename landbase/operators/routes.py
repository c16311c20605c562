"""Plan visit routes for field teams with a greedy nearest-neighbour heuristic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, row_number, struct

from landbase.functions.columns import named
from landbase.functions.sphere import GEOCENTRIC_COORDINATES, distance_m
from landbase.operators.boxes import CELL_M, join_intersecting_boxes
from landbase.operators.ordering import OrderedGroups
from landbase.operators.skew import lookup_join, repartition_across_cores
from landbase.operators.tiling import split_into_tiles
from landbase.workspace import materialize

_AXES = ("x", "y", "z")
_STOPS_PER_TILE = 512
_NEIGHBOURS_PER_STOP = 9
_TIE_TOLERANCE_M = 1e-6


def plan_visit_routes(holdings: DataFrame, team: str) -> DataFrame:
    """Plan one open route per value of ``team`` through its located holdings, starting at the smallest ID.

    Adds ``stop_no`` and ``leg_m``. Regardless of its length, a route always moves to the nearest unvisited
    seat, breaking ties by smallest ID. Spark deduplicates the seat locations and ranks the nearest
    neighbours of each. The traversal is sequential, so each team's route is built in a single task.
    """
    holdings = materialize(
        holdings.select("holding_id", col(team).alias("team"), "lon", "lat")
    )
    locations = holdings.groupBy("team", "lon", "lat").agg(
        F.min("holding_id").alias("stop")
    )
    visit_order = (
        _with_neighbours(locations)
        .groupBy("team")
        .applyInArrow(_walk, "stop long, turn long")
    )
    visits = lookup_join(
        holdings, locations.join(visit_order, "stop"), ["team", "lon", "lat"]
    )
    ordered_visits = OrderedGroups.of(
        visits, ["team"], ["turn", "holding_id"]
    ).numbered("stop_no")
    return (
        ordered_visits.previous("last", struct("lon", "lat"))
        .rows()
        .select(
            "holding_id",
            col("team").alias(team),
            *named(
                stop_no="int(stop_no)",
                leg_m=f"coalesce({distance_m('last.lon', 'last.lat', 'lon', 'lat')}, 0)",
            ),
        )
    )


def _with_neighbours(locations: DataFrame) -> DataFrame:
    """Add each stop's ``tile`` and nearest neighbours (``near``), sorted by ascending distance (``gaps``).

    The list includes the stop itself and every stop of the same team that is closer than ``horizon``.
    """
    tiled = split_into_tiles(
        locations.select("team", "stop", *named(**GEOCENTRIC_COORDINATES)),
        ["team"],
        _AXES,
        _STOPS_PER_TILE,
    )
    candidates = repartition_across_cores(_join_nearby_tiles(tiled)).mapInArrow(
        _find_nearest_in_tiles, "stop long, near long, gap double, reach double"
    )
    rank = row_number().over(Window.partitionBy("stop").orderBy("gap", "near"))
    nearest = candidates.withColumn("rank", rank).where(
        f"rank <= {_NEIGHBOURS_PER_STOP}"
    )
    neighbour_lists = nearest.groupBy("stop").agg(
        *named(
            ranked="sort_array(collect_list(struct(gap, near)))",
            horizon=f"if(count(*) = {_NEIGHBOURS_PER_STOP}, max(gap), max(reach))",
        )
    )
    return tiled.join(
        neighbour_lists.select(
            "stop", "horizon", *named(near="ranked.near", gaps="ranked.gap")
        ),
        "stop",
    )


def _join_nearby_tiles(tiled: DataFrame) -> DataFrame:
    """Pair each tile's ``stops`` with those of every tile (``others``) within a density-based radius (``reach``)."""
    squared_diagonal = " + ".join(
        f"pow(max({axis}) - min({axis}), 2)" for axis in _AXES
    )
    tile_aggregates = named(
        own="min(stop)",
        low=array(*map(F.min, _AXES)),
        high=array(*map(F.max, _AXES)),
        reach=f"sqrt(({squared_diagonal}) * {_NEIGHBOURS_PER_STOP} / count(*))",
        stops=collect_list(struct("stop", *_AXES)),
    )
    tile_index = materialize(tiled.groupBy("team", "tile").agg(*tile_aggregates))
    # Projecting onto a plane never increases distances, so a 2D grid join finds every tile within the 3D radius.
    projected_box = "struct(low[1] - {0} AS xmin, low[2] - {0} AS ymin, high[1] + {0} AS xmax, high[2] + {0} AS ymax)".format
    search_boxes = tile_index.select(
        "team",
        "own",
        "low",
        "high",
        "reach",
        *named(box=projected_box(f"(reach + {2 * _TIE_TOLERANCE_M})")),
    )
    tile_boxes = tile_index.select(
        "team",
        *named(other="own", other_low="low", other_high="high", box=projected_box(0)),
    )
    squared_distance = " + ".join(
        f"pow(greatest(low[{i}] - other_high[{i}], other_low[{i}] - high[{i}], 0), 2)"
        for i in range(3)
    )
    candidates = join_intersecting_boxes(
        search_boxes, tile_boxes, CELL_M, within=["team"]
    ).select("left.*", "right.*")
    pairs = candidates.where(f"sqrt({squared_distance}) <= reach + {_TIE_TOLERANCE_M}")
    pairs = lookup_join(
        pairs.select("own", "other", "reach"),
        tile_index.select("own", "stops"),
        ["own"],
        "inner",
    )
    pairs = lookup_join(
        pairs,
        tile_index.select(*named(other="own", others="stops")),
        ["other"],
        "inner",
    )
    return pairs.select("stops", "others", "reach")


def _find_nearest_in_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for stops, other_stops, radius in zip(
            batch["stops"], batch["others"], batch["reach"].to_pylist(), strict=True
        ):
            (ids, points), (other_ids, other_points) = (
                _extract_ids_and_points(pa.Table.from_struct_array(side.values))
                for side in (stops, other_stops)
            )
            distances = _vector_norms(
                (other_points - points[:, None]).reshape(-1, 3)
            ).reshape(len(ids), -1)
            nearest = distances.argsort(axis=1)[:, :_NEIGHBOURS_PER_STOP]
            distances = np.take_along_axis(distances, nearest, axis=1)
            in_radius = np.nonzero(distances <= radius)
            columns = {
                "stop": ids[in_radius[0]],
                "near": other_ids[nearest[in_radius]],
                "gap": distances[in_radius],
            }
            yield pa.record_batch(
                columns | {"reach": np.full(len(in_radius[0]), radius)}
            )


def _walk(stops: pa.Table) -> pa.Table:
    """Build one team's route from the precomputed neighbour lists.

    Falls back to a tile search only when a stop's list is exhausted or a tie may extend past its end.
    """
    ids, points = _extract_ids_and_points(stops)
    tile_index = _TileIndex(points, stops["tile"].to_numpy())
    id_order = ids.argsort()
    neighbours = id_order[
        np.searchsorted(ids[id_order], pc.list_flatten(stops["near"]).to_numpy())
    ]
    distances = pc.list_flatten(stops["gaps"]).to_numpy()
    horizons = stops["horizon"].to_numpy()
    offsets = np.append(0, np.cumsum(pc.list_value_length(stops["near"]).to_numpy()))
    is_unvisited = np.ones(len(ids), bool)

    def find_nearest_in_list(current: int) -> list[int]:
        remaining = [
            i
            for i in range(offsets[current], offsets[current + 1])
            if is_unvisited[neighbours[i]]
        ]
        if (
            not remaining
            or (radius := distances[remaining[0]] + _TIE_TOLERANCE_M)
            >= horizons[current]
        ):
            return []
        return [neighbours[i] for i in remaining if distances[i] <= radius]

    path = [id_order[0]]
    while len(path) < len(ids):
        is_unvisited[current := path[-1]] = False
        path.append(
            min(
                find_nearest_in_list(current)
                or tile_index.nearest(current, is_unvisited),
                key=ids.item,
            )
        )
    return pa.table({"stop": ids[path], "turn": np.arange(len(path))})


class _TileIndex:
    """Spatial index of a team's stops by tile. Visited stops are removed lazily when a tile is next searched."""

    def __init__(self, points: np.ndarray, tile_ids: np.ndarray) -> None:
        order = tile_ids.argsort()
        _, tile_starts = np.unique(tile_ids[order], return_index=True)
        self.points = points
        self.stops = np.split(order, tile_starts[1:])
        self.low, self.high = (
            ufunc.reduceat(points[order], tile_starts)
            for ufunc in (np.minimum, np.maximum)
        )

    def nearest(self, stop: int, is_unvisited: np.ndarray) -> np.ndarray:
        """Return the nearest unvisited stops, including ties.

        Tiles are searched in order of distance until none can contain a closer stop.
        """
        origin = self.points[stop]
        tile_distances = _vector_norms(
            np.maximum(np.maximum(self.low - origin, origin - self.high), 0)
        )
        candidates = []
        distances = []
        radius = np.finfo(float).max
        while tile_distances[tile := tile_distances.argmin()] <= radius:
            tile_distances[tile] = np.inf
            self.stops[tile] = self.stops[tile][is_unvisited[self.stops[tile]]]
            if not len(self.stops[tile]):
                self.low[tile] = np.inf
                continue
            candidates.append(self.stops[tile])
            distances.append(_vector_norms(self.points[candidates[-1]] - origin))
            radius = min(radius, distances[-1].min() + _TIE_TOLERANCE_M)
        return np.concatenate(candidates)[np.concatenate(distances) <= radius]


def _extract_ids_and_points(stops: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return stops["stop"].to_numpy(), np.column_stack(
        [stops[axis].to_numpy() for axis in _AXES]
    )


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
