"""Test visit routes against a greedy nearest-neighbour reference implementation."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from landbase.operators.routes import (
    _TileIndex,
    _walk,
    _with_neighbours,
    plan_visit_routes,
)
from landbase.plans import fieldwork
from tests.support.compare import run_reference_sql
from tests.support.distances import compute_distance_m


def nearest_neighbour_route_length(seats: pd.DataFrame) -> float:
    current, *unvisited = seats.sort_values("holding_id")[["lon", "lat"]].to_numpy()
    length = 0.0
    while unvisited:
        distances = compute_distance_m(current, np.array(unvisited))
        length = length + distances.min()
        current = unvisited.pop(distances.argmin())
    return length


def check_routes(routes: pd.DataFrame, seats: pd.DataFrame) -> None:
    visits = routes.merge(
        seats, on=["holding_id", "seat_municipality"], validate="one_to_one"
    )
    assert len(visits) == len(seats) == len(routes)
    for _, route in visits.sort_values("stop_no").groupby(
        "seat_municipality", dropna=False
    ):
        points = route[["lon", "lat"]].to_numpy()
        assert list(route.stop_no) == list(range(1, len(route) + 1))
        assert route.holding_id.iloc[0] == route.holding_id.min()
        assert list(route.leg_m) == pytest.approx(
            [0, *compute_distance_m(points[:-1], points[1:])], abs=1e-6
        )
        assert route.leg_m.sum() <= nearest_neighbour_route_length(route) + 1e-3


@pytest.mark.parametrize("zone", ["awkward_zone", "sample_zone"])
def test_each_municipality_has_one_short_route_covering_its_sample(
    request, spark, zone
):
    data_dir = request.getfixturevalue(zone)
    sample = (
        run_reference_sql("survey_sample", data_dir).select(["holding_id"]).to_pandas()
    )
    seats = (
        run_reference_sql("integrated_baseline", data_dir)
        .to_pandas()
        .merge(sample)
        .dropna(subset="lon")
    )
    check_routes(fieldwork.survey_routes(spark, data_dir).toPandas(), seats)


def test_multi_tile_route_is_complete_and_no_longer_than_nearest_neighbour(spark):
    points = (
        np.random.default_rng(3).uniform([-8.7, 41.3], [-8.6, 41.4], (900, 2)).round(6)
    )
    seats = pd.DataFrame(
        [*points, *points[:1].repeat(100, axis=0), *points[:3]], columns=["lon", "lat"]
    )
    seats = seats.assign(
        holding_id=seats.index[::-1], seat_municipality=[None] * 1000 + ["Small"] * 3
    )
    routes_df = plan_visit_routes(spark.createDataFrame(seats), "seat_municipality")
    check_routes(routes_df.toPandas(), seats)


def test_walk_uses_neighbour_lists_and_rarely_searches_tile_index(spark, tiny_tasks):
    rng = np.random.default_rng(5)
    clustered_points = rng.normal([-8.65, 41.35], 0.001, (700, 2))
    scattered_points = rng.uniform([-8.7, 41.3], [-8.6, 41.4], (800, 2))
    points = np.vstack([clustered_points, scattered_points, [[-8.4, 41.6]]])
    stops_pdf = pd.DataFrame(points, columns=["lon", "lat"]).assign(
        stop=range(len(points)), team="Large"
    )
    stops_table = _with_neighbours(spark.createDataFrame(stops_pdf)).toArrow()
    with patch.object(
        _TileIndex, "nearest", autospec=True, side_effect=_TileIndex.nearest
    ) as nearest_spy:
        actual = _walk(stops_table)["stop"].to_pylist()

    expected = [0]
    unvisited = list(range(1, len(points)))
    while unvisited:
        expected.append(
            unvisited.pop(
                compute_distance_m(points[expected[-1]], points[unvisited]).argmin()
            )
        )
    assert actual == expected
    assert 0 < nearest_spy.call_count < 0.15 * len(points)


def test_very_long_route_visits_grid_in_serpentine_order(spark):
    grid_row, offset = np.divmod(np.arange(25_001), 1_000)
    grid_col = np.where(grid_row % 2, 999 - offset, offset)
    seats = pd.DataFrame(
        {"lon": -8.7 + 0.0002 * grid_col, "lat": 41.3 + 0.005 * grid_row}
    )
    seats = seats.assign(holding_id=seats.index, seat_municipality="Long")
    route = (
        plan_visit_routes(spark.createDataFrame(seats), "seat_municipality")
        .toPandas()
        .sort_values("stop_no")
    )
    points = seats[["lon", "lat"]].to_numpy()
    assert list(route.holding_id) == list(seats.holding_id)
    assert route.leg_m.sum() == pytest.approx(
        compute_distance_m(points[:-1], points[1:]).sum()
    )
