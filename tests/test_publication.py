"""Tests that the CSV and GeoJSON outputs are published together atomically."""

from __future__ import annotations

from dataclasses import replace

import pytest

from landbase.plans import baseline
from landbase.sources import publication
from landbase.sources.csv_files import read_csv
from landbase.sources.geojson_files import read_geojson
from landbase.sources.publication import (
    PublicationError,
    get_current_version_path,
    new_version,
    publish_baseline,
)
from tests.support.compare import rows
from tests.support.stops import InjectedFailure, inject_failure
from tests.support.worked_example import EXPECTED_BASELINE, WGS84_SOURCE


def test_failure_between_writes_leaves_both_previous_outputs_intact(
    spark, worked_zone, tmp_path
):
    output_dir = str(tmp_path)
    zero_uaa_config = replace(WGS84_SOURCE, eligible_classes=("Nothing",))

    def read_published() -> list[list[tuple]]:
        return [
            rows(read(spark, get_current_version_path(spark, output_dir)))
            for read in (read_csv, read_geojson)
        ]

    baseline.baseline_full_run(spark, worked_zone, WGS84_SOURCE, output_dir)
    for step in ("write_geojson", "write_marker"):
        with inject_failure(publication, step, call=1), pytest.raises(InjectedFailure):
            baseline.baseline_full_run(spark, worked_zone, zero_uaa_config, output_dir)
        assert read_published() == [
            EXPECTED_BASELINE,
            [row for row in EXPECTED_BASELINE if row[-1] is not None],
        ]

    baseline.baseline_full_run(spark, worked_zone, zero_uaa_config, output_dir)
    assert [[row[2] for row in output] for output in read_published()] == [
        [0.0] * 9,
        [0.0] * 8,
    ]


def test_row_count_mismatch_on_read_back_aborts_publication(
    spark, worked_zone, tmp_path
):
    holdings = baseline.holding_baseline(spark, worked_zone, WGS84_SOURCE)
    with pytest.raises(PublicationError, match="9 of 10 records"):
        publish_baseline(holdings, str(tmp_path), n_holdings=10, n_located=8)
    with pytest.raises(FileNotFoundError):
        get_current_version_path(spark, str(tmp_path))
    assert not list(tmp_path.glob("versions/*"))


def test_concurrent_runs_use_separate_version_directories(spark, tmp_path):
    with new_version(spark, str(tmp_path)) as first, new_version(
        spark, str(tmp_path)
    ) as second:
        assert first != second
    with new_version(spark, str(tmp_path)) as third:
        assert get_current_version_path(spark, str(tmp_path)).endswith(
            max(first, second)
        )
    assert get_current_version_path(spark, str(tmp_path)).endswith(third)
