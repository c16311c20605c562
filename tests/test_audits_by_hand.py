"""Tests for profiles, overlaps, blocks and series against hand-calculated results on synthetic data."""

from __future__ import annotations

import math

from landbase.functions.sphere import EARTH_RADIUS_M
from landbase.plans import editions, integration, report, shapes
from tests.support.awkward import CLASSES
from tests.support.compare import assert_same_rows
from tests.support.tables import make_rows, make_rectangle, write_tables


def make_vineyard_cover_tables(
    *records: tuple[str, float | None]
) -> dict[str, list[dict]]:
    return {
        "subparcels": make_rows(
            "itemid_txt areaha", records, "objectid", ocsolo="Vinha"
        ),
        "cover_classes": CLASSES,
    }


def make_hectare_square(x: float, y: float) -> list:
    return [[make_rectangle(100 * x, 100 * y, 100, 100)]]


def test_source_overlap_compares_shared_holdings_and_universe_unions_all_sources(
    spark, tmp_path
):
    plots = [
        ("a", "F1", "1", "North", 0.5),
        ("b", "F2", "PT 1", "East", 0.25),
        ("c", "F3", "3", "North", 9.0),
    ]
    parcels = [("A", 1, "North"), ("B", 1, "South"), ("C", 2, "North")]
    data_dir = write_tables(
        tmp_path,
        parcels=make_rows("itemid decnif_num freguesia_1", parcels, "objectid"),
        platform_plots=make_rows(
            "plot_ref farm_code tax_ref parish_name farmed_ha", plots
        ),
        herd_declarations=make_rows("decnif_num", [(3,), (4,), (4,)], "declaration_id"),
        wells=make_rows("decnif_num", [(1,), (5,), (None,)], "well_id"),
        **make_vineyard_cover_tables(("A", 1.0), ("B", 2.0)),
    )
    assert_same_rows(
        integration.source_overlap(spark, data_dir), [(1, 2, 3.0, 2, 0.75, -2.25, 2, 1)]
    )
    expected_universe = [
        (1, True, True, False, True, 3, "registry"),
        (2, True, False, False, False, 1, "registry"),
        (3, False, True, True, False, 2, "platform"),
        (4, False, False, True, False, 1, "livestock"),
        (5, False, False, False, True, 1, "wells"),
    ]
    assert_same_rows(integration.holding_universe(spark, data_dir), expected_universe)


def test_farm_codes_are_clustered_only_by_tax_numbers_and_confirmed_links(
    spark, tmp_path
):
    plots = make_rows(
        "plot_ref farm_code tax_ref",
        [("a", "A", "7"), ("b", "B", "7"), ("c", "C", "8"), ("d", "D", None)],
    )
    links = make_rows(
        "farm_code decnif_num same_farm", [("B", 8, True), ("D", 8, False)], "link_id"
    )
    data_dir = write_tables(tmp_path, platform_plots=plots, farm_links=links)
    clusters_df = integration.holding_identity_clusters(spark, data_dir)
    assert_same_rows(
        clusters_df, [*((code, "A", 3, 2, 7) for code in "ABC"), ("D", "D", 1, 0, None)]
    )


def test_dispersion_is_measured_from_the_seat(spark, tmp_path):
    plots = zip(
        "abc",
        (5.0, 3.0, 2.0),
        (math.degrees(metres / EARTH_RADIUS_M) for metres in (0, 300, 1500)),
    )
    plot_rows = make_rows(
        "plot_ref farmed_ha lat", plots, tax_ref="1", parish_name="North", lon=0.0
    )
    dispersion_df = report.holding_dispersion(
        spark, write_tables(tmp_path, platform_plots=plot_rows)
    )
    assert_same_rows(dispersion_df, [(1, 3, 600.0, 1500.0, 390.0, 2.0)])


def test_edition_series_compares_only_consecutive_years(spark, tmp_path):
    archive = [
        (year, [{"ocsolo": "Vinha", "areaha": area}])
        for year, area in ((2023, 9.0), (2025, 2.0))
    ]
    data_dir = write_tables(
        tmp_path,
        past_parcels=make_rows(
            "edition pieces",
            archive,
            "record_id",
            itemid="A",
            decnif_num=1,
            concelho_1="M",
        ),
        parcels=make_rows(
            "itemid decnif_num", [("A", 1), ("B", 2)], "objectid", concelho_1="M"
        ),
        **make_vineyard_cover_tables(("A", 2.0), ("B", 0.5)),
    )
    past_rows = [
        (2023, "M", 1, 1, 9.0, None, None, None),
        (2025, "M", 1, 1, 2.0, None, None, None),
    ]
    assert_same_rows(
        editions.edition_series(spark, data_dir),
        [*past_rows, (2026, "M", 2, 2, 2.5, 1, 0.5, 25.0)],
    )


def test_blocks_connect_along_edges_but_not_at_corners_or_across_other_holdings(
    spark, tmp_path
):
    cells = [(1, 0, 0), (1, 1, 0), (1, 2, 0), (1, 3, 1), (2, 3, 0), (1, 4, 0)]
    parcels = make_rows(
        "decnif_num geom",
        [(h, make_hectare_square(x, y)) for h, x, y in cells],
        "objectid",
        area_ha=0.1,
    )
    expected = [
        *((n, 1, 0, 3, 0.3) for n in range(3)),
        (3, 1, 3, 1, 0.1),
        (4, 2, 4, 1, 0.1),
        (5, 1, 5, 1, 0.1),
    ]
    assert_same_rows(
        shapes.contiguous_land_blocks(spark, write_tables(tmp_path, parcels=parcels)),
        expected,
    )


def test_missing_parish_is_proposed_from_five_nearest_neighbours_within_radius(
    spark, tmp_path
):
    # Three of A's five nearest neighbours are in parish S, although most of its neighbours overall are in parish N.
    locations = [
        ("A", None, 0),
        *zip("BCDEFGH", "NSSSNNN", (0.5, 1, 1.5, 2, 2.5, 3, 3.5)),
        ("Z", None, 20),
    ]
    parcels = [(key, parish, make_hectare_square(x, 0)) for key, parish, x in locations]
    data_dir = write_tables(
        tmp_path,
        parcels=make_rows("itemid freguesia_1 geom", parcels, "objectid", decnif_num=1),
    )
    assert_same_rows(
        shapes.missing_parish_proposals(spark, data_dir),
        [("A", 1, "S", 5, 3), ("Z", 1, None, 0, 0)],
    )
