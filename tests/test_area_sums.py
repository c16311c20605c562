"""Tests that sums include finite areas of any magnitude. The extreme values are synthetic."""

from __future__ import annotations

import math

from landbase.functions.columns import named
from landbase.functions.numbers import exact_sum
from landbase.plans import baseline
from tests.support.awkward import CLASSES
from tests.support.compare import rows
from tests.support.tables import make_rows, write_tables

AREA_MAGNITUDES = [1.5, 9e15, math.nextafter(1e20, 0), 1e20, 1e29, 1e300]


def make_vineyard_tables(*parcels: tuple[int, str, float]) -> dict[str, list[dict]]:
    """Build registry tables of all-vineyard parcels from (holding ID, location, area) tuples."""
    records = [
        (f"P{n}", holding, location, location, area)
        for n, (holding, location, area) in enumerate(parcels)
    ]
    return {
        "parcels": make_rows(
            "itemid decnif_num freguesia_1 concelho_1 area_ha", records, "objectid"
        ),
        "subparcels": make_rows(
            "itemid_txt areaha",
            [(r[0], r[-1]) for r in records],
            "objectid",
            ocsolo="Vinha",
        ),
        "cover_classes": CLASSES,
    }


def test_exact_sum_preserves_precision_at_every_magnitude(spark):
    groups = (
        [[area, 0.1, -area, 0.2, None] for area in AREA_MAGNITUDES]
        + [[area, area, 0.5] for area in AREA_MAGNITUDES]
        + [[None]]
    )
    df = spark.createDataFrame(
        [(n, area) for n, group in enumerate(groups) for area in group],
        "n int, area double",
    )
    sums_df = df.repartition(4).groupBy("n").agg(*named(total=exact_sum("area")))
    assert dict(rows(sums_df)) == dict(
        enumerate(
            [
                *[0.3] * len(AREA_MAGNITUDES),
                *(2 * area + 0.5 for area in AREA_MAGNITUDES),
                0.0,
            ]
        )
    )


def test_large_areas_cancelling_across_parishes_preserve_remainder_and_determine_seat(
    spark, tmp_path
):
    parcels = [
        (1, "B", 1e20),
        (1, "B", 0.1),
        (1, "A", -1e20),
        (1, "A", 0.2),
        (2, "A", 1e308),
        (2, "A", 1e308),
    ]
    holdings_df = baseline.holding_baseline(
        spark, write_tables(tmp_path, **make_vineyard_tables(*parcels))
    )
    assert rows(
        holdings_df.select("holding_id", "uaa_ha", "area_ha", "seat_parcel_id")
    ) == [
        (1, 0.3, 0.3, "P0"),
        (2, math.inf, math.inf, "P4"),
    ]
