"""Tests that compare spatial searches with brute-force results, using points clustered at multiple scales."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import struct

from landbase.operators.boxes import (
    join_boxes_across_groups,
    self_join_intersecting_boxes,
    join_intersecting_boxes,
)
from landbase.operators.nearest import find_nearest_sites
from landbase.operators.surroundings import aggregate_within_radius
from tests.support.compare import assert_same_rows
from tests.support.distances import compute_distance_m

pytestmark = pytest.mark.usefixtures("tiny_tasks")

EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (179.9999, 10.0),
    (-179.9999, 10.0),
    (30.0, 89.9999),
    (-150.0, 89.9999),
]


def generate_clustered_points(seed: int, n: int) -> pd.DataFrame:
    """Generate points spread 1 m to 10 km around one location, plus a few near (0, 0), the antimeridian and a pole."""
    rng = np.random.default_rng(seed)
    clustered = (-8.7, 41.3) + rng.normal(size=(n, 2)) * 10 ** rng.uniform(
        -5, -1, (n, 1)
    )
    edge_cases = EDGE_CASE_COORDINATES + rng.uniform(
        0, 5e-5, (len(EDGE_CASE_COORDINATES), 2)
    )
    return pd.DataFrame([*clustered, *edge_cases], columns=["lon", "lat"])


def test_nearest_sites_match_brute_force(spark):
    queries = generate_clustered_points(1, 150)
    sites = generate_clustered_points(2, 400)
    actual = find_nearest_sites(
        spark.createDataFrame(queries.reset_index(names="query")),
        "query",
        spark.createDataFrame(sites.reset_index(names="site")),
        "site",
        radii_m=[50, math.inf],
        k=3,
        tie_m=0,
    )
    expected = [
        (query, int(site))
        for query, point in enumerate(queries.to_numpy())
        for site in compute_distance_m(point, sites.to_numpy()).argsort()[:3]
    ]
    assert_same_rows(actual.select("query", "site"), expected)


@pytest.mark.parametrize("every_point", [True, False])
def test_radius_aggregation_counts_each_point_and_owner_once(spark, every_point):
    centres = generate_clustered_points(3, 120)
    points = generate_clustered_points(4, 300)
    owners = points.index // 4
    partial_aggregates = aggregate_within_radius(
        spark.createDataFrame(centres),
        spark.createDataFrame(points.assign(owner=owners)),
        radius_m=80,
        measures={
            "n_points": "count(*)",
            "n_owners": "count(DISTINCT if(is_new, owner, NULL))",
        },
        owner="owner",
        every_point=every_point,
    )
    actual = centres.merge(
        partial_aggregates.toPandas().groupby(["lon", "lat"], as_index=False).sum(),
        how="left",
    ).fillna(0)
    within_radius = [
        compute_distance_m(centre, points.to_numpy()) <= 80
        for centre in centres.to_numpy()
    ]
    assert list(actual.n_owners) == [owners[mask].nunique() for mask in within_radius]
    assert (
        list(actual.n_points) == [mask.sum() for mask in within_radius]
    ) == every_point


def test_box_join_returns_each_intersecting_pair_once_for_any_box_size(spark):
    rng = np.random.default_rng(5)
    corners = rng.integers(-40, 40, (120, 2)) * 10.0
    sizes = rng.choice(
        [0, 10, 90, 700, 6_000, 1e12], (120, 2), p=[0.1, 0.3, 0.4, 0.1, 0.07, 0.03]
    )
    bounds = pd.DataFrame(
        np.hstack([corners, corners + sizes]), columns=["xmin", "ymin", "xmax", "ymax"]
    )
    boxes = spark.createDataFrame(bounds.reset_index(names="id")).select(
        "id", struct(*bounds).alias("box")
    )
    expected = [
        (a.Index, b.Index)
        for a in bounds[:70].itertuples()
        for b in bounds[50:].itertuples()
        if a.xmin <= b.xmax
        and b.xmin <= a.xmax
        and a.ymin <= b.ymax
        and b.ymin <= a.ymax
    ]
    pairs = join_intersecting_boxes(
        boxes.where("id < 70"), boxes.where("id >= 50"), cell_size=20
    )
    assert_same_rows(pairs.selectExpr("left.id AS a", "right.id AS b"), expected)


def test_box_self_join_returns_each_pair_once_in_sparse_cells_dense_cells_and_coarse_grids(
    spark,
):
    rng = np.random.default_rng(6)
    corners = rng.integers(-20, 20, (160, 2)) * 10.0
    corners[:20] = 0
    sizes = rng.choice(
        [0, 10, 90, 700, 6_000, 1e12], (160, 2), p=[0.1, 0.6, 0.2, 0.05, 0.03, 0.02]
    )
    bounds = pd.DataFrame(
        np.hstack([corners, corners + sizes]), columns=["xmin", "ymin", "xmax", "ymax"]
    )
    boxes = spark.createDataFrame(bounds.reset_index(names="id")).select(
        "id", struct(*bounds).alias("box")
    )
    expected = [
        (a.Index, b.Index)
        for a, b in product(bounds.itertuples(), repeat=2)
        if a.xmin <= b.xmax
        and b.xmin <= a.xmax
        and a.ymin <= b.ymax
        and b.ymin <= a.ymax
    ]
    assert_same_rows(
        self_join_intersecting_boxes(boxes, cell_size=20).selectExpr(
            "left.id AS a", "right.id AS b"
        ),
        expected,
    )


def test_identical_boxes_are_joined_only_across_groups(spark):
    box_expr = "struct(0D AS xmin, 0D AS ymin, 1D AS xmax, 1D AS ymax) AS box"
    pairs = join_boxes_across_groups(
        spark.range(18).selectExpr("id", "id % 6 AS group_no", box_expr),
        5,
        cell_size=20,
    )
    expected = [(a, b) for a, b in product(range(18), repeat=2) if a % 6 < b % 6]
    assert_same_rows(pairs.selectExpr("left.id AS a", "right.id AS b"), expected)
