"""Tests that compare dissolved outlines with known unions and rasterized results."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from landbase.functions.shapes import SHAPE_TYPE
from landbase.operators.outlines import build_holding_outlines
from landbase.operators.overlay import Footprints
from landbase.plans import shapes
from landbase.plans.inputs import Registry
from tests.support.compare import collect_by_key, rows
from tests.support.tables import make_rectangle, ring
from tests.support.traffic import measure_shuffle_bytes

SQUARE = make_rectangle(0, 0, 100, 100)


def aggregate_by_holding(parts: DataFrame) -> DataFrame:
    totals = [
        F.sum(name).alias(name) for name in ("n_holes", "outline_ha", "perimeter_m")
    ]
    return parts.groupBy("holding_id", "n_parts", "n_records", "n_skipped").agg(*totals)


def build_outline_parts(spark, geoms_by_holding: dict[int, list]) -> DataFrame:
    records = [
        (holding_id, geom)
        for holding_id, geoms in geoms_by_holding.items()
        for geom in geoms
    ]
    return build_holding_outlines(
        spark.createDataFrame(records, f"holding_id long, geom {SHAPE_TYPE}")
    )


def dissolve_holdings(spark, geoms_by_holding: dict[int, list]) -> list[dict]:
    return (
        aggregate_by_holding(build_outline_parts(spark, geoms_by_holding))
        .orderBy("holding_id")
        .toArrow()
        .to_pylist()
    )


def test_parts_holes_area_and_perimeter_of_known_unions(spark):
    grid_squares = [
        [[make_rectangle(100 * x, 100 * y, 100, 100)]]
        for x in range(3)
        for y in range(3)
    ]
    border_squares = grid_squares[:4] + grid_squares[5:]
    cases = [
        ([[[SQUARE]], [[make_rectangle(100, 0, 100, 100)[::-1]]]], (1, 0, 2, 600)),
        ([[[SQUARE]], [[SQUARE]], [[SQUARE[:-1]]], None], (1, 0, 1, 400)),
        ([[[SQUARE]], [[make_rectangle(50, 50, 100, 100)]]], (1, 0, 1.75, 600)),
        ([[[SQUARE]], [[make_rectangle(100, 25, 50, 50)]]], (1, 0, 1.25, 500)),
        ([[[SQUARE]], [[make_rectangle(10, 10, 20, 20)]]], (1, 0, 1, 400)),
        ([[[SQUARE]], [[make_rectangle(100, 100, 100, 100)]]], (2, 0, 2, 800)),
        (
            [
                [[SQUARE, make_rectangle(10, 10, 20, 20)]],
                [[make_rectangle(10, 10, 20, 20)]],
            ],
            (1, 0, 1, 400),
        ),
        (
            [[[SQUARE]], [[ring((0, 0), (500, 500), (500, 0), (0, 500))]]],
            (1, 0, 1, 400),
        ),
        ([*border_squares, [[make_rectangle(125, 125, 50, 50)]]], (2, 1, 8.25, 1800)),
    ]
    outlines = dissolve_holdings(
        spark, {n: geoms for n, (geoms, _) in enumerate(cases)}
    )
    actual = [
        (o["n_parts"], o["n_holes"], o["outline_ha"], o["perimeter_m"])
        for o in outlines
    ]
    assert actual == [pytest.approx(expected) for _, expected in cases]


def test_random_rectangle_unions_match_rasterized_area_and_perimeter(spark):
    rng = random.Random(4)
    holdings = {
        n: [[rng.randint(1, 6) for _ in range(4)] for _ in range(7)] for n in range(60)
    }
    outlines = dissolve_holdings(
        spark,
        {
            n: [[[make_rectangle(*box)]] for box in boxes]
            for n, boxes in holdings.items()
        },
    )
    for outline, boxes in zip(outlines, holdings.values(), strict=True):
        raster = np.zeros((14, 14), int)
        for x, y, width, height in boxes:
            raster[x : x + width, y : y + height] = 1
        assert outline["outline_ha"] * 10_000 == pytest.approx(raster.sum())
        expected_perimeter = sum(
            abs(np.diff(raster, axis=axis)).sum() for axis in (0, 1)
        )
        assert outline["perimeter_m"] == pytest.approx(expected_perimeter)


def test_near_duplicate_polygons_dissolve_into_one_outline_with_union_area(spark):
    corners = [
        (-49_005, 181_005),
        (-48_900, 181_020),
        (-48_890, 181_100),
        (-48_995, 181_090),
    ]
    offsets = np.random.default_rng(6).uniform(0, 1, (150, 4, 2)).round(3)
    polygons = [[ring(*(corners + offset))] for offset in offsets]
    (outline,) = dissolve_holdings(spark, {1: [[polygon] for polygon in polygons]})
    union = Footprints.of(spark.createDataFrame([(polygons,)], f"geom {SHAPE_TYPE}"))
    assert (outline["n_records"], outline["n_parts"], outline["n_holes"]) == (150, 1, 0)
    assert outline["outline_ha"] * 10_000 == pytest.approx(union.areas().first().area)


def test_large_block_dissolves_into_one_part_and_every_holding_has_a_row(spark):
    block = [
        [[make_rectangle(50 * x, 50 * y, 50, 50)]]
        for x in range(100)
        for y in range(51)
    ]
    # A polygon with a hole, nested inside another polygon's hole.
    nested = [
        [[SQUARE, make_rectangle(10, 10, 80, 80)]],
        [[make_rectangle(20, 20, 50, 50), make_rectangle(30, 30, 10, 10)]],
    ]
    parts = build_outline_parts(
        spark, {1: block, 2: [None, [[ring((0, 0), (5, 5))]]], 3: [*nested, None]}
    )
    assert rows(parts.drop("geom")) == [
        (1, 1, 1, 5_100, 0, 0, 1_275.0, 15_100.0),
        (2, None, 0, 2, 2, 0, 0.0, 0.0),
        (3, 1, 2, 3, 1, 1, 0.36, 720.0),
        (3, 2, 2, 3, 1, 1, 0.24, 240.0),
    ]


def test_registry_outline_areas_match_overlay_union_areas(spark, sample_zone):
    parts = shapes.holding_outlines(spark, sample_zone)
    outlines = collect_by_key(aggregate_by_holding(parts), "holding_id")
    faults = shapes.geometry_faults(spark, sample_zone).where(
        "layer = 'parcels' AND fault != 'open_ring'"
    )
    records = Registry(spark, sample_zone).records.dropna(subset="holding_id")
    usable_records = records.join(
        faults, records.objectid == faults.feature_id, "left_anti"
    )
    close_rings_expr = "transform(geom, polygon -> transform(polygon, ring -> array_append(ring, ring[0])))"
    holding_geoms = usable_records.groupBy("holding_id").agg(
        expr(f"flatten(collect_list({close_rings_expr})) AS geom")
    )
    unions = Footprints.of(holding_geoms)
    expected = dict(
        rows(
            unions.members.join(unions.areas(), "shape_id").select("holding_id", "area")
        )
    )
    actual = {
        holding_id: outline["outline_ha"] * 10_000
        for holding_id, outline in outlines.items()
    }
    n_records = dict(rows(records.groupBy("holding_id").count()))
    assert actual == pytest.approx(dict.fromkeys(n_records, 0) | expected)
    assert {
        holding_id: outline["n_records"] for holding_id, outline in outlines.items()
    } == n_records
    for n_holes, geojson in rows(
        parts.where("n_parts > 0").select("n_holes", "outline")
    ):
        assert [len(polygon) for polygon in json.loads(geojson)["coordinates"]] == [
            1 + n_holes
        ]


def test_edges_of_isolated_polygons_are_not_shuffled_individually(spark):
    circles = (
        30 * np.exp(2j * np.pi * np.arange(200) / 200)
        + (125 + 125j)
        + (250 + 250j) * np.arange(50)[:, None]
    )
    geoms = [
        [[ring(*zip(circle.real.tolist(), circle.imag.tolist(), strict=True))]]
        for circle in circles
    ]
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: build_outline_parts(spark, {1: geoms}).toArrow()
        )
        < 190 * circles.size
    )
