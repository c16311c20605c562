"""Tests for area grids, place validation and nitrate exposure, using small inputs with hand-computed results."""

from __future__ import annotations

import math

from landbase.functions.sphere import EARTH_RADIUS_M
from landbase.operators.exposure import (
    compute_holding_nitrate_exposure,
    interpolate_nitrate,
)
from landbase.plans import groundwater, shapes
from tests.support.awkward import CLASSES
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    make_rows,
    timestamp_at_day,
    make_rectangle,
    ring,
    write_tables,
)
from tests.support.traffic import measure_shuffle_bytes


def test_farmed_area_is_allocated_by_cell_overlap_with_first_valid_geometry(
    spark, tmp_path
):
    # A's first geometry is unclosed, and its three records triple its UAA. B has half a square metre east of x = 250.
    # C's first valid geometry has zero area, D has no holding, and E has no geometry.
    parcels = [
        ("A", 1, [[make_rectangle(900, 900, 10, 10)[:-1]]]),
        (
            "A",
            1,
            [[make_rectangle(-100, 0, 300, 100), make_rectangle(50, 25, 100, 50)]],
        ),
        ("A", 1, [[make_rectangle(900, 900, 10, 10)]]),
        ("B", 2, [[make_rectangle(150, 200, 100.05, 10)]]),
        ("C", 2, [[ring((0, 0), (1, 1), (2, 2))]]),
        ("C", 2, [[make_rectangle(0, 0, 10, 10)]]),
        ("D", None, [[make_rectangle(0, 0, 10, 10)]]),
        ("E", 3, None),
    ]
    subparcels = make_rows(
        "itemid_txt areaha",
        zip("ABCDE", (1.0, -0.5, 2.0, 9.0, 0.25)),
        "objectid",
        ocsolo="Vinha",
    )
    records = make_rows("itemid decnif_num geom", parcels, "objectid")
    zone = write_tables(
        tmp_path, parcels=records, subparcels=subparcels, cover_classes=CLASSES
    )
    expected = [
        (-1, 0, 1, 1, 1.2, 1.0),
        (0, 0, 2, 2, 1.3, 1.6),
        (None, None, 2, 2, 4.25, None),
    ]
    assert_same_rows(shapes.farmed_area_grid(spark, zone), expected)


def test_geometry_spanning_many_cells_is_allocated_by_cell_overlap(spark, tmp_path):
    geom = [[make_rectangle(0, 0, 1000, 995)], [make_rectangle(2, 996, 5, 2)]]
    zone = write_tables(
        tmp_path,
        parcels=[{"objectid": 1, "itemid": "A", "decnif_num": 1, "geom": geom}],
    )
    expected = {
        (x, y): 0.01 if y < 99 else 0.005 for x in range(100) for y in range(100)
    } | {(0, 99): 0.006}
    grid = shapes.farmed_area_grid(spark, zone, cell_m=10).select(
        "cell_x", "cell_y", "n_parcels", "drawn_ha"
    )
    assert_same_rows(grid, [(*cell, 1, area) for cell, area in expected.items()])


def test_stated_places_are_validated_against_records_sharing_an_edge(spark, tmp_path):
    # A row of squares. B is duplicated, E touches D only at a corner, and the square with a null key does not vote.
    squares = [
        ("A", 0, 0, "FAO "),
        ("B", 1, 0, "Fão"),
        (" B", 1, 0, "Fão"),
        ("C", 2, 0, "Estela"),
    ]
    squares += [("D", 3, 0, "Apúlia"), ("E", 4, 1, "Apúlia"), (None, 3, 1, "Apúlia")]
    municipalities = {"C": "M", "D": "M"}
    parcels = [
        (key, [[make_rectangle(x, y, 1, 1)]], parish, municipalities.get(key))
        for key, x, y, parish in squares
    ]
    zone = write_tables(
        tmp_path,
        parcels=make_rows("itemid geom freguesia_1 concelho_1", parcels, "objectid"),
    )
    expected = [
        (0, "parish", "FAO ", 2, "variant", "Fão"),
        (1, "parish", "Fão", 2, "variant", "FAO "),
        (2, "parish", "Fão", 2, "variant", "FAO "),
        (3, "parish", "Estela", 3, "conflict", "Fão"),
        (4, "parish", "Apúlia", 1, "conflict", "Estela"),
        (5, "parish", "Apúlia", 0, "unchecked", None),
        *((objectid, "municipality", "M", 1, "confirmed", None) for objectid in (3, 4)),
    ]
    assert_same_rows(shapes.stated_place_check(spark, zone), expected)


def test_geometry_shared_by_many_keys_is_validated_without_pairwise_join(
    spark, tmp_path
):
    duplicates = [(str(n), "Fão" if n else "Estela") for n in range(60_000)]
    parcels = make_rows(
        "itemid freguesia_1",
        duplicates,
        "objectid",
        geom=[[make_rectangle(0, 0, 1, 1)]],
    )
    results = shapes.stated_place_check(spark, write_tables(tmp_path, parcels=parcels))
    status_counts = results.groupBy("n_voters", "status", "proposed_name").count()
    assert_same_rows(
        status_counts,
        [(59_999, "confirmed", None, 59_999), (59_999, "conflict", "Fão", 1)],
    )


def test_points_are_not_shuffled_once_per_neighbouring_cube(spark):
    def generate_points(n: int):
        return spark.range(n).selectExpr(
            "id AS well_id", "0.05 * sin(id) AS lon", "0.05 * cos(id * id) AS lat"
        )

    points = generate_points(20_000).drop("well_id")
    wells = generate_points(150)
    valid_samples = wells.selectExpr(
        "well_id", "timestamp'2025-06-01' AS sampled_at", "40D AS nitrate_mg_l"
    )
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, points.repartition("lon").collect
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: interpolate_nitrate(points, wells, valid_samples, 500).collect(),
        )
        < 5 * single_shuffle_bytes
    )


def test_nitrate_exposure_handles_nulls_duplicates_and_empty_samples(spark):
    parcel_rows = [
        (1, 2.0, 0.0, 0.0),
        (1, 2.0, 0.0, 0.0),
        (1, None, -0.0, 0.0),
        (2, 1.0, None, None),
        (None, 3.0, 0.0, 0.0),
    ]
    parcels = spark.createDataFrame(
        parcel_rows, "holding_id long, uaa_ha double, lon double, lat double"
    )
    well_rows = [
        (1, 0.001, 0.0),
        (1, 0.001, 0.0),
        (2, -0.001, 0.0),
        (3, None, 0.0),
        (None, 0.0, 0.0),
    ]
    wells = spark.createDataFrame(well_rows, "well_id long, lon double, lat double")
    samples = spark.createDataFrame(
        [(1, 90.0), (2, 30.0), (3, 999.0), (None, 999.0)], "well_id long, mg_l double"
    )
    valid_samples = samples.selectExpr(
        "well_id", "timestamp'2025-06-01' AS sampled_at", "mg_l AS nitrate_mg_l"
    )
    expected = [
        (2025, 1, 3, 4.0, 4.0, 70.0, 70.0),
        (2025, None, 1, 3.0, 3.0, 70.0, 70.0),
    ]
    assert_same_rows(
        compute_holding_nitrate_exposure(parcels, wells, valid_samples, 500), expected
    )
    assert compute_holding_nitrate_exposure(
        parcels, wells, valid_samples.limit(0), 500
    ).isEmpty()


def test_nitrate_is_interpolated_by_inverse_square_distance_weighting(spark, tmp_path):
    def metres_to_lat(metres: float) -> float:
        return math.degrees(metres / EARTH_RADIUS_M)

    # For plot a, well 1 has four times the weight of each of wells 2 and 3. Only well 1 is within range of plot b.
    wells = make_rows(
        "well_id lat",
        [(1, metres_to_lat(100)), (2, metres_to_lat(-200)), (3, metres_to_lat(-200))],
        lon=0.0,
    )
    samples = [
        (1, timestamp_at_day(0), 50.0),
        (1, timestamp_at_day(1), 70.0),
        (2, timestamp_at_day(0), 10.0),
        (3, timestamp_at_day(0), 20.0),
        (2, timestamp_at_day(-365), 50.0),
    ]
    plots = [
        ("a", "1", 3.0, 0.0),
        ("b", "1", 1.0, metres_to_lat(550)),
        ("c", "1", 9.0, metres_to_lat(700)),
        ("d", "2", 0.0, 0.0),
    ]
    zone = write_tables(
        tmp_path,
        wells=wells,
        well_samples=make_rows("well_id sampled_at nitrate_mg_l", samples, "sample_id"),
        platform_plots=make_rows("plot_ref tax_ref farmed_ha lat", plots, lon=0.0),
    )
    expected = [
        (2026, 1, 2, 4.0, 1.0, 60.0, 48.75),
        (2026, 2, 1, 0.0, 0.0, 45.0, None),
        (2025, 1, 1, 3.0, 0.0, 50.0, 50.0),
        (2025, 2, 1, 0.0, 0.0, 50.0, None),
    ]
    assert_same_rows(groundwater.holding_nitrate_exposure(spark, zone), expected)
