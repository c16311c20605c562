"""Test report jobs against hand-calculated results for a synthetic zone with ties, nulls and edge cases."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from landbase.config import PLATFORM
from landbase.plans.catalog import JOBS
from tests.support.compare import assert_same_rows
from tests.support.tables import make_rows, make_rectangle, write_tables
from tests.support.worked_example import WGS84_SOURCE

# Key, holding, municipality, parish, declared and farmed hectares, and centroid.
# Holding 1 has equal area in A and B, and the tie-break makes A its seat, exactly on a grid cell corner.
PARCELS = [
    ("P1", 1, "North", "A", 3.0, 2.0, (-8.5, 41.0)),
    ("P2", 1, "South", "B", 3.0, 2.0, (-8.25, 41.0)),
    ("P3", 2, "South", "A", 1.0, 1.0, (-8.500244140625, 41.0)),
    ("P4", 3, None, None, 5.0, None, None),
]
# Key, code, tax number, municipality, parish, area, farmed area, lon, lat. Holding 1 is also in the registry.
PLOTS = [
    ("S1", "F1", "1", "North", "A", 9.0, 9.0, None, None),
    ("S2", "04", "4", "North", "A", 2.0, 2.0, -8.4999, 41.0001),
    ("S3", "04", "4", "North", None, 1.0, 1.0, -8.0, 41.0),
    ("S4", "04", None, "North", "C", 0.5, 0.5, None, None),
    ("S5", "4", None, None, None, 0.0, 0.25, None, None),
]
# Edition, key, holding, parish and land cover. Holding 9 transfers all its land to 2, and 8 only half to 3.
ARCHIVE = [
    (2025, "P1", 1, "B", [("Vinha", 1.0), ("Olival", 1.0)]),
    (2025, "P3", 9, "A", [("Vinha", 0.5)]),
    (2025, "P4", 8, None, []),
    (2025, "P5", 8, None, []),
    (2023, "P3", 9, "A", [("Vinha", 4.0)]),
]
# Well, year and nitrate concentration in mg/l.
RESULTS = [
    (1, 2022, 10.0),
    (1, 2022, 30.0),
    (1, 2023, 60.0),
    (1, 2024, 50.0),
    (2, 2024, 50.5),
    (2, 2025, -999.0),
]
# Holding, species and livestock units, all declared with the same timestamp.
HERDS = [
    (1, "cattle", 99.0),
    (1, "cattle", 6.0),
    (1, None, 1.0),
    (3, "goats", 2.0),
    (77, "pigs", -1.0),
]

BOTH_SOURCES = {"sources": (WGS84_SOURCE, PLATFORM)}
REGISTRY_ONLY = {"registry": WGS84_SOURCE}
EXPECTED = {
    "source_contribution": (
        BOTH_SOURCES,
        [("registry", 3, 5.0, 75.0, 62.5), ("platform", 1, 3.0, 25.0, 37.5)],
    ),
    "territorial_rollup": (
        BOTH_SOURCES,
        [
            ("parish", "North", "A", 4.0, 5.0, 2, 1, 1, 2),
            ("parish", "North", None, 1.0, 1.0, 1, 0, 0, 1),
            ("parish", "South", "A", 1.0, 1.0, 1, 1, 1, 1),
            ("parish", "South", "B", 2.0, 3.0, 1, 1, 1, 1),
            ("parish", None, None, 0.0, 5.0, 1, 0, 0, 1),
            ("municipality", "North", None, 5.0, 6.0, 3, 1, 1, 2),
            ("municipality", "South", None, 3.0, 4.0, 2, 2, 2, 2),
            ("municipality", None, None, 0.0, 5.0, 1, 0, 0, 1),
            ("zone", None, None, 8.0, 15.0, 6, 3, 3, 4),
        ],
    ),
    "holding_fragmentation": (
        BOTH_SOURCES,
        [
            (1, "registry", 2, 2, 2),
            (2, "registry", 1, 1, 1),
            (3, "registry", 1, 0, 0),
            (4, "platform", 2, 1, 1),
        ],
    ),
    "fragmentation_summary": (BOTH_SOURCES, [(3, 4 / 3, 2, 200 / 3, 1)]),
    "uaa_by_municipality_source": (
        BOTH_SOURCES,
        [("North", 2.0, 3.0, 5.0), ("South", 3.0, 0.0, 3.0), (None, 0.0, 0.0, 0.0)],
    ),
    "holdings_by_municipality_source": (
        BOTH_SOURCES,
        [("North", 1, 1, 2), ("South", 1, 0, 1), (None, 1, 0, 1)],
    ),
    "seat_density": (
        BOTH_SOURCES,
        [(-1700, 8200, 2, 1, 7.0), (-1701, 8200, 1, 0, 1.0)],
    ),
    "survey_estimates": (
        BOTH_SOURCES,
        [
            (level, place, indicator, n_sampled, total, 0.0, total)
            for level, place, n_sampled, totals in [
                ("municipality", "North", 2, (7.0, 1.0, 0.0)),
                ("municipality", "South", 1, (1.0, 1.0, 1.0)),
                ("municipality", None, 1, (0.0, 0.0, 0.0)),
                ("zone", None, 4, (8.0, 2.0, 1.0)),
            ]
            for indicator, total in zip(
                ("uaa_ha", "has_well", "over_limit"), totals, strict=True
            )
        ],
    ),
    "double_counted_land": (REGISTRY_ONLY, [(4, 2, 2, 3.0, 1, 2.0, 1, 1)]),
    "platform_farm_register": (
        {},
        [
            ("F1", None, 9.0, 9.0, 0.0, 100.0, 1, "A", "S1", None, None, 0, 0.0),
            ("04", None, 3.5, 3.5, 0.0, 100.0, 3, "A", "S2", 41.0001, -8.4999, 1, 0.5),
            ("4", None, 0.25, 0.0, -0.25, None, 1, None, None, None, None, 1, 0.25),
        ],
    ),
    "holding_turnover": (REGISTRY_ONLY, [(2026, 2, 2, 1, 1, 1.0, 0.5, 2.0)]),
    "land_cover_transitions": (
        REGISTRY_ONLY,
        [
            (2026, "Olival", "Vinha", 1, 3.0),
            (2026, "Vinha", "Vinha", 1, 1.0),
            (2026, None, None, 1, 5.0),
        ],
    ),
    "holding_succession": (
        REGISTRY_ONLY,
        [
            (2023, 9, 1, "first", None, 2023, 9),
            (2025, 1, 1, "first", None, 2025, 1),
            (2025, 8, 2, "first", None, 2025, 8),
            (2025, 9, 1, "first", None, 2025, 9),
            (2026, 1, 2, "stayed", None, 2025, 1),
            (2026, 2, 1, "succeeded", 9, 2025, 9),
            (2026, 3, 1, "new", None, 2026, 3),
        ],
    ),
    "well_nitrate_trend": (
        {},
        [(1, 4, 1, 3, 2024, 50.0, 15.0), (2, 1, 1, 1, 2024, 50.5, None)],
    ),
    "livestock_density": (
        BOTH_SOURCES,
        [
            (2026, "North", "A", 1, 7.0, 7.0, 1.0),
            (2026, None, None, 2, 2.0, None, None),
        ],
    ),
}


def write_input_tables(folder) -> str:
    def make_square(centroid: tuple[float, float] | None) -> list | None:
        return centroid and [
            [make_rectangle(centroid[0] - 2**-10, centroid[1] - 2**-10, 2**-9, 2**-9)]
        ]

    def start_of_year(year: int) -> datetime:
        return datetime(year, 1, 1, tzinfo=UTC)

    parcels = [(*row[:5], make_square(row[6])) for row in PARCELS]
    subparcels = [(row[0], row[5]) for row in PARCELS if row[5]]
    archive = [(*row[:4], make_rows("ocsolo areaha", row[4])) for row in ARCHIVE]
    samples = [
        (well_id, start_of_year(year), nitrate) for well_id, year, nitrate in RESULTS
    ]
    plot_fields = "plot_ref farm_code tax_ref municipality_name parish_name plot_ha farmed_ha lon lat"
    return write_tables(
        folder,
        parcels=make_rows(
            "itemid decnif_num concelho_1 freguesia_1 area_ha geom", parcels, "objectid"
        ),
        subparcels=make_rows(
            "itemid_txt areaha", subparcels, "objectid", subparcela="1", ocsolo="Vinha"
        ),
        platform_plots=make_rows(plot_fields, PLOTS),
        past_parcels=make_rows(
            "edition itemid decnif_num freguesia_1 pieces", archive, "record_id"
        ),
        wells=make_rows("well_id decnif_num", [(1, 1), (2, 2), (3, None)]),
        well_samples=make_rows("well_id sampled_at nitrate_mg_l", samples, "sample_id"),
        herd_declarations=make_rows(
            "decnif_num species livestock_units",
            HERDS,
            "declaration_id",
            ref_year=2026,
            declared_at=start_of_year(2026),
        ),
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    data_dir = write_input_tables(tmp_path_factory.mktemp("by_hand"))
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                lambda job: JOBS[job](spark, data_dir, **EXPECTED[job][0]).toArrow(),
                job,
            )
            for job in EXPECTED
        }


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED[job][1])
