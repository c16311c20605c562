"""Tests for scenarios, distributions, overlays and series against hand-calculated results on synthetic data."""

from __future__ import annotations

from datetime import UTC, datetime

from landbase.plans import baseline, groundwater, report, shapes
from tests.support.compare import assert_same_rows
from tests.support.tables import make_rows, make_rectangle, ring, write_tables

CLASSES = make_rows(
    "cover_label eligible doubtful crop_group",
    [
        ("Vinha", True, False, "vineyard"),
        ("Estufa", True, False, "protected"),
        ("Pousio", True, True, "temporary"),
        ("Mato", False, True, "other"),
        ("Horta", True, True, "temporary"),
    ],
)
PARCEL_FIELDS = "itemid decnif_num concelho_1 freguesia_1 area_ha"


def make_subparcel_rows(*subparcels: tuple[str, str, float]) -> list[dict]:
    return make_rows("itemid_txt ocsolo areaha", subparcels, "objectid", subparcela="1")


def make_vineyard_tables(*parcels: tuple) -> dict[str, list[dict]]:
    """Build registry tables in which every parcel is entirely vineyard."""
    return {
        "parcels": make_rows(PARCEL_FIELDS, parcels, "objectid"),
        "subparcels": make_subparcel_rows(
            *((key, "Vinha", area) for key, *_, area in parcels)
        ),
        "cover_classes": CLASSES,
    }


def test_toggling_doubtful_class_eligibility_changes_uaa_and_seats(spark, tmp_path):
    # Excluding fallow ties holding 1's parishes on UAA, so the larger is selected. Including scrub ties holding 4's
    # parcels, so the lowest key is selected. P3 is duplicated and has a null parish, and P4's scrub has zero area.
    parcels = [
        ("P1", 1, "A", 3.0),
        ("P2", 1, "B", 4.0),
        ("P3", 2, None, 2.0),
        ("P3", 2, None, 2.0),
    ]
    parcels += [("P4", 3, "A", 1.0), ("P5", 4, "A", 1.0), ("P6", 4, "A", 1.0)]
    subparcels = [
        ("P1", "Vinha", 1.0),
        ("P1", "Pousio", 1.0),
        ("P2", "Vinha", 1.0),
        ("P3", "Mato", 0.25),
    ]
    subparcels += [("P4", "Mato", 0.0), ("P5", "Mato", 1.0), ("P6", "Vinha", 1.0)]
    records = make_rows("itemid decnif_num freguesia_1 area_ha", parcels, "objectid")
    data_dir = write_tables(
        tmp_path,
        parcels=records,
        subparcels=make_subparcel_rows(*subparcels),
        cover_classes=CLASSES,
    )
    assert_same_rows(
        baseline.eligibility_sensitivity(spark, data_dir),
        [
            ("Pousio", 1, 3.0, 2.0, "A", "B", "P1", "P2"),
            ("Mato", 2, 0.0, 0.5, None, None, None, None),
            ("Mato", 4, 1.0, 2.0, "A", "A", "P6", "P5"),
        ],
    )


def test_size_distribution_interpolates_percentiles_between_tied_and_distinct_sizes(
    spark, tmp_path
):
    # North has 0.5, 1, 1 and 3.5 ha. Gini is the sum of ordered-pair absolute differences (18 ha) over 2 x 4 x 6 = 48.
    north = [
        (f"P{n}", n, "North", "A", area)
        for n, area in enumerate((1.0, 3.5, 0.0, 0.5, 1.0), start=1)
    ]
    plots = make_rows(
        "plot_ref tax_ref municipality_name parish_name farmed_ha",
        [("S1", "9", "North", "A", 0.25)],
    )
    data_dir = write_tables(
        tmp_path,
        platform_plots=plots,
        **make_vineyard_tables(*north, ("P6", 6, "North", None, 2.0)),
    )
    assert_same_rows(
        report.holding_size_distribution(spark, data_dir),
        [
            ("North", "registry", 4, 1, 0.875, 1.0, 1.625, 2.75, 18 / 48),
            ("North", "platform", 1, 1, 0.25, 0.25, 0.25, 0.25, 0.0),
            (None, "registry", 1, 0, 2.0, 2.0, 2.0, 2.0, 0.0),
        ],
    )


def test_greenhouses_are_assigned_to_parcel_with_largest_overlap(spark, tmp_path):
    def make_geom(*box: float) -> list:
        return [[make_rectangle(*box)]]

    parcels = [
        (1, "P1", 10, make_geom(0, 0, 100, 100)),
        (2, " P2 ", 20, make_geom(100, 0, 100, 100)),
    ]
    parcels += [(3, "P3", None, make_geom(0, 200, 10, 10))]
    even_split = make_geom(90, 10, 20, 10)
    mostly_east = make_geom(95, 30, 20, 10)
    sliver_1m2 = make_geom(199.5, 0, 10, 2)
    self_intersecting = [[ring((10, 10), (30, 30), (30, 10), (10, 20))]]
    footprints = [
        even_split,
        mostly_east,
        mostly_east,
        sliver_1m2,
        make_geom(0, 200, 5, 5),
        self_intersecting,
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        parcels=make_rows("objectid itemid decnif_num geom", parcels),
        subparcels=make_subparcel_rows(("P1", "estufa", 1.0), ("P2", "Estufa", 1.0)),
        cover_classes=CLASSES,
        greenhouses=make_rows("greenhouse_id geom", enumerate(footprints, start=1)),
    )
    assert_same_rows(
        shapes.greenhouse_overlay(spark, data_dir),
        [
            (1, 200.0, 1, 10, 100.0, "undeclared"),
            (2, 200.0, 2, 20, 150.0, "declared"),
            (3, 200.0, 2, 20, 150.0, "declared"),
            (4, 20.0, None, None, None, "unregistered"),
            (5, 25.0, 3, None, 25.0, "undeclared"),
        ],
    )


def test_seat_heatmap_wraps_across_antimeridian(spark, tmp_path):
    # Grid nodes are 111.2 m apart at the equator, so a 300 m radius covers an offset of (2, 1) but not (2, 2).
    seats = [
        ("S1", "1", 179.999, 0.0),
        ("S2", "2", 179.999, 0.0),
        ("S3", "3", None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        platform_plots=make_rows("plot_ref tax_ref lon lat", seats, parish_name="A"),
    )
    expected_densities = {
        179997: {-1: 2.08, 0: 4.31, 1: 2.08},
        179998: {-2: 2.08, -1: 11.16, 0: 15.79, 1: 11.16, 2: 2.08},
        179999: {-2: 4.31, -1: 15.79, 0: 21.22, 1: 15.79, 2: 4.31},
        -180000: {-2: 2.08, -1: 11.16, 0: 15.79, 1: 11.16, 2: 2.08},
        -179999: {-1: 2.08, 0: 4.31, 1: 2.08},
    }
    assert_same_rows(
        report.seat_heatmap(spark, data_dir).selectExpr(
            "node_x", "node_y", "n_seats", "round(density, 2)"
        ),
        [
            (x, y, 2, density)
            for x, column in expected_densities.items()
            for y, density in column.items()
        ],
    )


def test_pressure_series_uses_per_edition_seats_and_counts_each_well_once(
    spark, tmp_path
):
    def get_year_start(year: int) -> datetime:
        return datetime(year, 1, 1, tzinfo=UTC)

    # The holdings swap parcels in 2026, and holding 1's cattle move with its seat. Its two 2026 declarations share
    # a timestamp, so the higher ID is kept. Well 3 has no 2025 sample, so its 2026 year-over-year change is null.
    prior_parcels = [("P1", 2, "North", "A", 1.0), ("P2", 1, "South", "B", 4.0)]
    archive = [
        (*row, make_rows("ocsolo areaha", [("Vinha", row[-1])]))
        for row in prior_parcels
    ]
    herds = [(1, 2025, 5.0), (1, 2026, 99.0), (1, 2026, 7.0), (3, 2026, 2.0)]
    herd_constants = {"species": "cattle", "declared_at": get_year_start(2026)}
    readings = [
        (1, 2025, 10.0),
        (1, 2025, 30.0),
        (1, 2026, 50.0),
        (3, 2024, 40.0),
        (3, 2026, 45.0),
    ]
    samples = [
        (well_id, get_year_start(year), nitrate)
        for well_id, year, nitrate in readings + 3 * [(2, 2026, 10.0)]
    ]
    data_dir = write_tables(
        tmp_path,
        past_parcels=make_rows(
            f"{PARCEL_FIELDS} pieces", archive, "record_id", edition=2025
        ),
        herd_declarations=make_rows(
            "decnif_num ref_year livestock_units",
            herds,
            "declaration_id",
            **herd_constants,
        ),
        wells=make_rows(
            "well_id municipality", [(1, "North"), (2, "North"), (3, "South")]
        ),
        well_samples=make_rows("well_id sampled_at nitrate_mg_l", samples, "sample_id"),
        **make_vineyard_tables(
            ("P1", 1, "North", "A", 2.0),
            ("P2", 2, "South", "B", 3.0),
            ("P3", 3, None, "C", 1.0),
        ),
    )
    assert_same_rows(
        groundwater.pressure_nitrate_series(spark, data_dir),
        [
            (2025, "North", 1, 1.0, 0.0, 1, 20.0, None),
            (2025, "South", 1, 4.0, 5.0, 0, None, None),
            (2026, "North", 1, 2.0, 7.0, 2, 30.0, 30.0),
            (2026, "South", 1, 3.0, 0.0, 1, 45.0, None),
        ],
    )
