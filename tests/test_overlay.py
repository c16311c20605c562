"""Tests for spatial overlays, including geometries with thousands of vertices."""

from __future__ import annotations

import math
import random
import re
from itertools import product
from unittest import mock

import pytest

from landbase.functions.bands import split_into_bands
from landbase.functions.shapes import SHAPE_TYPE
from landbase.operators import overlay
from landbase.operators.boxes import CELL_M, join_intersecting_boxes
from landbase.operators.overlay import (
    Footprints,
    find_parcel_overlaps,
    join_points_to_shapes,
)
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import make_rectangle
from tests.support.traffic import measure_shuffle_bytes

RECORD_SCHEMA = (
    f"objectid bigint, parcel_id string, holding_id bigint, geom {SHAPE_TYPE}"
)
RADIUS_M, N_VERTICES = 400.0, 4_000


def make_circle(x: float, y: float) -> list:
    angles = (
        2 * math.pi * (n % N_VERTICES) / N_VERTICES for n in range(N_VERTICES + 1)
    )
    return [
        [
            [
                [x + RADIUS_M * math.cos(angle), y + RADIUS_M * math.sin(angle)]
                for angle in angles
            ]
        ]
    ]


def test_complex_geometry_overlay_is_accurate_and_compares_only_nearby_trapezoids(
    spark,
):
    geoms = [
        make_circle(0, 0),
        make_circle(0.6 * RADIUS_M, 0.8 * RADIUS_M),
        [[make_rectangle(-300.0, -200.0, 200.0, 10.0)]],
        None,
    ]
    records = spark.createDataFrame(
        [(n, f"P{n}", n, geom) for n, geom in enumerate(geoms)], RECORD_SCHEMA
    )
    intersection_area = RADIUS_M**2 * (2 * math.pi / 3 - math.sqrt(3) / 2)
    assert rows(find_parcel_overlaps(records)) == [
        (0, 1, pytest.approx(intersection_area, rel=1e-5), False),
        (0, 2, pytest.approx(2_000), False),
    ]

    footprints = Footprints.of(records)
    areas = sorted(area for _, area in rows(footprints.areas()))
    assert areas == pytest.approx(
        [2_000, math.pi * RADIUS_M**2, math.pi * RADIUS_M**2], rel=1e-5
    )
    candidate_pairs = join_intersecting_boxes(
        footprints.slabs, footprints.slabs, CELL_M
    ).where("left.shape_id < right.shape_id")
    assert (
        candidate_pairs.selectExpr(
            "sum(size(left.pieces) * size(right.pieces))"
        ).first()[0]
        < 100 * N_VERTICES
    )


def test_parcel_overlaps_handle_edge_case_keys_and_geometries(spark):
    square, shifted, distant = (
        [[make_rectangle(x, 0.0, 10.0, 10.0)]] for x in (0.0, 6.0, 500.0)
    )
    tiny = [[make_rectangle(900.0, 0.0, 0.5, 0.5)]]
    elongated = [[make_rectangle(-9_000.0, 9.0, 9_003.0, 5.0)]]
    records = [
        (1, "A", 7, square),
        (1, "A", 7, square),
        (2, "", None, square),
        (3, None, 7, square),
    ]
    records += [
        (4, "B", 7, shifted),
        (5, "C", 8, distant),
        (6, "C", 9, distant),
        (7, "D", 8, None),
        (8, "E", 8, None),
    ]
    records += [
        (9, "F", 8, []),
        (10, "G", 8, []),
        (11, "H", 8, tiny),
        (12, "I", 8, tiny),
        (13, "J", 8, elongated),
    ]
    duplicate_record_overlaps = [
        (1, 2, 100.0, None),
        (1, 4, 40.0, True),
        (1, 13, 3.0, False),
    ]
    expected = [*duplicate_record_overlaps * 2, (2, 4, 40.0, None), (2, 13, 3.0, None)]
    assert_same_rows(
        find_parcel_overlaps(spark.createDataFrame(records, RECORD_SCHEMA)), expected
    )
    assert find_parcel_overlaps(spark.createDataFrame([], RECORD_SCHEMA)).isEmpty()


def test_trapezoids_of_typical_parcels_are_shuffled_once(spark):
    rng = random.Random(1)

    def make_random_polygon(x: float, y: float) -> list:
        radii = (rng.uniform(20, 40) for _ in range(24))
        ring = [
            [x + r * math.cos(n * math.pi / 12), y + r * math.sin(n * math.pi / 12)]
            for n, r in enumerate(radii)
        ]
        return [[[*ring, ring[0]]]]

    centres = product(range(50, 3_000, 125), repeat=2)
    records = spark.createDataFrame(
        [
            (n, f"P{n}", n, make_random_polygon(*centre))
            for n, centre in enumerate(centres)
        ],
        RECORD_SCHEMA,
    )
    slabs = Footprints.of(records).slabs
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, slabs.repartition("shape_id").collect
    )
    assert (
        measure_shuffle_bytes(spark, lambda: find_parcel_overlaps(records).collect())
        < 2.2 * single_shuffle_bytes
    )


def test_touching_parcels_add_little_shuffle_overhead(spark):
    diamond = [(32.0, 0.0), (0.0, 32.0), (-32.0, 0.0), (0.0, -32.0), (32.0, 0.0)]

    def measure_overlap_shuffle(step: int) -> int:
        centres = (
            (step * (x + y), step * (x - y)) for x, y in product(range(40), repeat=2)
        )
        rings = ([[x + dx, y + dy] for dx, dy in diamond] for x, y in centres)
        records = spark.createDataFrame(
            [(n, f"P{n}", n, [[ring]]) for n, ring in enumerate(rings)], RECORD_SCHEMA
        )
        return measure_shuffle_bytes(
            spark, lambda: assert_same_rows(find_parcel_overlaps(records), [])
        )

    assert measure_overlap_shuffle(step=32) < 1.1 * measure_overlap_shuffle(step=72)


def test_geometries_shared_by_multiple_keys_are_found_without_extra_aggregation(spark):
    square = [[make_rectangle(0.0, 0.0, 10.0, 10.0)]]
    same_square = [[make_rectangle(-0.0, -0.0, 10.0, 10.0)]]
    records = spark.createDataFrame(
        [(1, "A", 7, square), (2, "B", 7, same_square)], RECORD_SCHEMA
    )
    with mock.patch.object(
        overlay, "materialize", wraps=overlay.materialize
    ) as materialize_spy:
        assert rows(find_parcel_overlaps(records)) == [(1, 2, 100.0, True)]
    plans = [
        call.args[0]._jdf.queryExecution().optimizedPlan().toString()
        for call in materialize_spy.call_args_list
    ]
    assert plans and not any(
        re.search(r"Aggregate \[shape_id.*parcel_id", plan) for plan in plans
    )


def test_geometry_with_null_z_overlaps_its_2d_duplicate_once(spark):
    ring = make_rectangle(0.0, 0.0, 10.0, 10.0)
    records = [
        (1, "A", 7, [[ring]]),
        (2, "B", 7, [[[[*vertex, None] for vertex in ring]]]),
    ]
    assert rows(
        find_parcel_overlaps(spark.createDataFrame(records, RECORD_SCHEMA))
    ) == [(1, 2, 100.0, True)]


def is_inside(geom: list | None, x: float, y: float) -> bool:
    def in_ring(ring: list) -> bool:
        edges = (
            (a, b)
            for a, b in zip(ring, ring[1:] + ring[:1], strict=True)
            if (a[1] > y) != (b[1] > y)
        )
        return (
            sum(x - a[0] < (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in edges)
            % 2
            == 1
        )

    return any(
        rings and in_ring(rings[0]) and not any(map(in_ring, rings[1:]))
        for rings in geom or ()
    )


def compute_bands(spark, geoms: list) -> list[list[dict]]:
    df = spark.createDataFrame(
        [(geom,) for geom in geoms], f"geom {SHAPE_TYPE}"
    ).coalesce(1)
    return df.select(split_into_bands("geom")).toArrow()[0].to_pylist()


def test_interior_points_lie_in_exactly_one_band_and_exterior_points_in_none(spark):
    rng = random.Random(1)

    def make_random_ring() -> list:
        y_offset = rng.randrange(12)
        return [
            [float(rng.randrange(9)), float(y_offset + rng.randrange(7))]
            for _ in range(rng.randrange(60))
        ]

    geoms = [
        [
            [make_random_ring() for _ in range(rng.randrange(4))]
            for _ in range(rng.randrange(4))
        ]
        for _ in range(60)
    ]
    bands_per_geom = compute_bands(spark, [None, *geoms])[1:]
    for (geom, bands), x, y in product(
        zip(geoms, bands_per_geom, strict=True), range(17), range(37)
    ):
        bands_at_y = [
            band for band in bands if band["box"]["ymin"] <= y / 2 < band["box"]["ymax"]
        ]
        candidates = [
            band["geom"]
            for band in bands_at_y
            if band["box"]["xmin"] <= x / 2 <= band["box"]["xmax"]
        ]
        assert sum(is_inside(band, x / 2, y / 2) for band in candidates) == is_inside(
            geom, x / 2, y / 2
        )
    assert max(map(len, bands_per_geom)) > 3
    assert (
        compute_bands(
            spark, [None, [], [[[[0.0, math.nan], [1.0, 1.0]]]], [[[[0.0, 1.0]]]]]
        )
        == [[]] * 4
    )


def test_band_vertex_counts_are_bounded_for_circle_and_zigzag(spark):
    zigzag = [[[[float(n), (n + 1.0) * (-1) ** n] for n in range(N_VERTICES)]]]
    circle_band_sizes, zigzag_band_sizes = (
        [len(band["geom"][0][0]) for band in bands]
        for bands in compute_bands(spark, [make_circle(0, 0), zigzag])
    )
    assert max(circle_band_sizes) < 40 and sum(zigzag_band_sizes) < 4 * N_VERTICES


def test_point_in_polygon_join_excludes_hole_of_complex_geometry(spark):
    shell, hole = (
        [[x * scale, y * scale] for x, y in make_circle(0, 0)[0][0]]
        for scale in (1e-5, 0.5e-5)
    )
    layer = spark.createDataFrame(
        [(1, [[shell, hole]]), (2, None)], f"objectid bigint, geom {SHAPE_TYPE}"
    )
    points = [(x * 1.7e-4, y * 1.7e-4) for x, y in product(range(-30, 30), repeat=2)]
    matches = join_points_to_shapes(
        spark.createDataFrame(points * 2, "lon double, lat double"), layer, 4326
    )
    assert sorted(rows(matches)) == [
        (*point, 1) for point in points if 0.002 < math.hypot(*point) < 0.004
    ]
