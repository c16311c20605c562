"""Tests for the baseline rules, using the worked example and generated registries."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from landbase.config import (
    BASELINE_COLUMNS,
    ParcelFields,
    PlatformSource,
    PlotFields,
    SubparcelFields,
)
from landbase.operators import integration, seats
from landbase.operators.conform import MissingFieldsError
from landbase.plans import baseline, report, stages
from landbase.plans.inputs import Registry, HoldingUniverse
from tests.support.compare import assert_same_rows, collect_by_key, rows
from tests.support.worked_example import EXPECTED_BASELINE, WGS84_SOURCE


def test_baseline_matches_the_worked_example(spark, worked_zone):
    holdings_df = baseline.holding_baseline(spark, worked_zone, WGS84_SOURCE)
    assert tuple(holdings_df.columns) == BASELINE_COLUMNS
    assert rows(holdings_df) == EXPECTED_BASELINE


def test_joined_stage_outputs_match_baseline(spark, worked_zone):
    totals_df, parishes_df, parcels_df = (
        stage(spark, worked_zone, WGS84_SOURCE)
        for stage in (stages.holding_totals, stages.dominant_parish, stages.seat_parcel)
    )
    joined_df = totals_df.join(parishes_df, "holding_id", "left").join(
        parcels_df, "holding_id", "left"
    )
    assert rows(joined_df.select(*BASELINE_COLUMNS)) == EXPECTED_BASELINE


def test_strict_baseline_deduplicates_keys_and_disables_seat_attribute_fallback(
    spark, worked_zone, tmp_path
):
    holdings = collect_by_key(
        baseline.strict_baseline(spark, worked_zone, WGS84_SOURCE, str(tmp_path)),
        "holding_id",
    )
    assert holdings[108]["uaa_ha"] == 1.5
    assert [holdings[107][name] for name in ("seat_parcel_label", "lat", "lon")] == [
        None
    ] * 3
    assert tuple(holdings[101].values()) == EXPECTED_BASELINE[0]
    dropped_df = spark.read.parquet(str(tmp_path / "dropped_records"))
    assert rows(dropped_df.select("objectid", "holding_id", "reason")) == [
        (15, 109, "repeated_key")
    ]


@pytest.mark.parametrize(
    ("job", "figures"),
    [
        (baseline.zone_summary, (9, 7, 2.25, 8.0, 20.25, 60.5, 57.47375)),
    ],
)
def test_summary_metrics_match_the_worked_example(spark, worked_zone, job, figures):
    assert_same_rows(job(spark, worked_zone, WGS84_SOURCE), [figures])


def test_eligible_classes_are_configurable(spark, worked_zone):
    nursery_source = replace(WGS84_SOURCE, eligible_classes=("Viveiros",))
    with_uaa_df = baseline.holding_baseline(spark, worked_zone, nursery_source).where(
        "uaa_ha > 0"
    )
    assert rows(with_uaa_df.select("holding_id", "uaa_ha", "seat_parcel_id")) == [
        (101, 1.5, "P3")
    ]


def test_missing_fields_from_all_sources_are_reported_in_one_error(spark, worked_zone):
    registry = replace(
        WGS84_SOURCE,
        parcel_fields=ParcelFields(parish="Freguesia_1"),
        subparcel_fields=SubparcelFields(subparcel_id="number", sub_area_ha="size"),
    )
    platform = PlatformSource(plot_fields=PlotFields(tax_ref="nif"))
    with pytest.raises(MissingFieldsError) as exc_info:
        HoldingUniverse(spark, worked_zone, [registry, platform]).baseline()
    expected_missing = {
        "parcels": ["Freguesia_1"],
        "subparcels": ["number", "size"],
        "platform_plots": ["nif"],
    }
    assert exc_info.value.missing == expected_missing


@pytest.mark.parametrize("name", ["registry", "../elsewhere", ""])
def test_duplicate_or_invalid_source_names_are_rejected(spark, worked_zone, name):
    with pytest.raises(ValueError, match="different names"):
        HoldingUniverse(
            spark, worked_zone, [WGS84_SOURCE, PlatformSource(name=name)]
        ).baseline()


def test_integrating_a_source_with_itself_is_idempotent(spark, worked_zone):
    parcels_df = Registry(spark, worked_zone, WGS84_SOURCE).parcels()
    integrated_df = integration.integrated_baseline(
        {"first": parcels_df, "again": parcels_df}
    )
    assert rows(integrated_df.select(*BASELINE_COLUMNS, "source")) == [
        (*h, "first") for h in EXPECTED_BASELINE
    ]


def test_shared_holdings_use_highest_priority_source(spark, awkward_zone):
    default_universe = HoldingUniverse(spark, awkward_zone)
    platform_first_df = HoldingUniverse(
        spark, awkward_zone, default_universe.sources[::-1]
    ).baseline()
    platform_ids_df = (
        default_universe.parcels_by_source["platform"]
        .select("holding_id")
        .dropna()
        .distinct()
    )
    assert_same_rows(
        platform_first_df.where("source = 'platform'").select("holding_id"),
        platform_ids_df,
    )
    assert_same_rows(
        platform_first_df.select("holding_id"),
        default_universe.baseline().select("holding_id"),
    )


def test_report_tables_match_indicators_and_are_overwritten_on_rerun(
    spark, awkward_zone, empty_zone, tmp_path
):
    def sum_column(table: str, column: str) -> float | None:
        return (
            spark.read.parquet(str(tmp_path / table))
            .selectExpr(f"sum({column})")
            .first()[0]
        )

    indicators = dict(
        rows(report.edition_report(spark, awkward_zone, output_dir=str(tmp_path)))
    )
    assert sum_column("uaa_by_municipality", "total_uaa_ha") == pytest.approx(
        indicators["uaa_ha"]
    )
    assert (
        sum_column("holdings_by_municipality", "total_holdings")
        == indicators["holdings"]
    )
    assert sum_column("territorial_totals", "n_parcels") == 3 * indicators["parcels"]
    assert 0 < sum_column("seat_density", "n_holdings") <= indicators["holdings"]
    assert sum_column("registry_unreviewed_classes", "n_rows") > 0

    report.edition_report(spark, empty_zone, output_dir=str(tmp_path))
    assert sum_column("seat_density", "n_holdings") is None
    assert sum_column("registry_unreviewed_classes", "n_rows") is None


_AREA_STRATEGY = st.sampled_from(
    [Decimal(text) for text in ("-0.1", "0", "0.1", "0.2", "0.3")]
)
_PARCEL_STRATEGY = st.fixed_dictionaries(
    {
        "holding_id": st.integers(1, 4),
        "parish": st.sampled_from([None, "Zebra", "Árvore", "zebra"]),
        "parcel_label": st.sampled_from([None, "a", "b"]),
        "uaa_ha": _AREA_STRATEGY,
        "area_ha": st.none() | _AREA_STRATEGY,
    }
)


def compute_expected_seat(parcels: list[Row]) -> tuple:
    """Return a holding's seat parish, seat parcel and label using a naive reference implementation."""

    def parish_sort_key(name: str) -> tuple:
        parish_parcels = [parcel for parcel in parcels if parcel.parish == name]
        return (
            -sum(p.uaa_ha for p in parish_parcels),
            -sum(p.area_ha or 0 for p in parish_parcels),
            name,
        )

    parish = min(
        {parcel.parish for parcel in parcels} - {None},
        key=parish_sort_key,
        default=None,
    )
    if parish is None:
        return None, None, None
    candidates = [parcel for parcel in parcels if parcel.parish == parish]
    candidates.sort(
        key=lambda p: (-p.uaa_ha, p.area_ha is None, -(p.area_ha or 0), p.parcel_id)
    )
    return (
        parish,
        candidates[0].parcel_id,
        next((p.parcel_label for p in candidates if p.parcel_label), None),
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    drawn=st.lists(_PARCEL_STRATEGY, min_size=15, max_size=30),
    n_partitions=st.integers(1, 5),
)
def test_seats_match_reference_implementation_under_any_partitioning(
    spark, drawn, n_partitions
):
    parcels = [{"parcel_id": f"P{n}", **parcel} for n, parcel in enumerate(drawn)]
    schema = (
        "parcel_id string, holding_id long, parish string, parcel_label string,"
        " uaa_ha decimal(24,8), area_ha decimal(24,8)"
    )
    holdings_df = seats.holding_baseline(
        spark.createDataFrame(parcels, schema).repartition(n_partitions)
    )
    parcels_by_holding = defaultdict(list)
    for parcel in parcels:
        parcels_by_holding[parcel["holding_id"]].append(Row(**parcel))
    expected = [
        (holding_id, *compute_expected_seat(group))
        for holding_id, group in parcels_by_holding.items()
    ]
    actual_df = holdings_df.select(
        "holding_id", "seat_parish", "seat_parcel_id", "seat_parcel_label"
    )
    assert_same_rows(actual_df, expected)
