"""Tests that deferred geometry loading gives the same seats, fallback positions included, from far fewer geometries."""

from __future__ import annotations

from functools import partial
from unittest import mock

import pytest

from landbase.operators import geometry
from landbase.operators.key_filter import apply_bloom_filter
from landbase.operators.skew import BROADCAST_BYTES_SETTING
from landbase.plans import baseline
from landbase.plans.catalog import JOBS
from landbase.workspace import run_concurrently
from tests.support.compare import assert_same_rows, rows, run_reference_sql
from tests.support.settings import spark_settings
from tests.support.worked_example import EXPECTED_BASELINE, WGS84_SOURCE


def test_late_shapes_results_match_locating_every_parcel(
    spark, awkward_zone, empty_zone, worked_zone
):
    def assert_matches_reference(job: str, zone: str) -> None:
        assert_same_rows(
            JOBS[job](spark, zone, late_shapes=True), run_reference_sql(job, zone)
        )

    cases = [
        (job, zone)
        for job in ("holding_baseline", "seat_density")
        for zone in (awkward_zone, empty_zone)
    ]
    run_concurrently(
        spark, *(partial(assert_matches_reference, *case) for case in cases)
    )
    assert (
        rows(
            baseline.holding_baseline(
                spark, worked_zone, WGS84_SOURCE, late_shapes=True
            )
        )
        == EXPECTED_BASELINE
    )


def test_late_shapes_reprojects_about_one_geometry_per_seat(spark, sample_zone):
    with mock.patch.object(
        geometry, "parcel_centroids", wraps=geometry.parcel_centroids
    ) as centroids_spy:
        holdings = baseline.holding_baseline(spark, sample_zone, late_shapes=True)
    n_reprojected = sum(call.args[0].count() for call in centroids_spy.call_args_list)
    assert (
        n_reprojected
        < 1.25 * holdings.count()
        < run_reference_sql("seat_candidates", sample_zone).num_rows
    )
    assert_same_rows(holdings, run_reference_sql("holding_baseline", sample_zone))


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_passed"),
    [("1000000", 1_200), ("2000", 5_000), ("0", 20_000)],
)
def test_bloom_filter_has_no_false_negatives_at_any_size_limit(
    spark, broadcast_bytes, most_passed
):
    df = spark.range(20_000).selectExpr("id", "string(id) AS key")
    with spark_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        passed_ids = {
            row.id
            for row in apply_bloom_filter(
                df, df.where("id % 20 = 0"), "key", 1_000
            ).collect()
        }
    assert passed_ids >= set(range(0, 20_000, 20)) and len(passed_ids) <= most_passed
