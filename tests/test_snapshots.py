"""Test that a snapshot gives the same results as its source layers and is joined without a shuffle."""

from __future__ import annotations

import shutil

import pytest

from landbase.operators.skew import ROWS_PER_TASK_SETTING
from landbase.plans import deliveries, stages
from landbase.plans.catalog import JOBS
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.settings import spark_settings


@pytest.fixture(scope="module")
def crowded_snapshot(spark, awkward_zone, tmp_path_factory) -> str:
    """Write a snapshot in which many keys are treated as hot keys, too large for one bucket."""
    output_dir = tmp_path_factory.mktemp("crowded")
    with spark_settings(spark, {ROWS_PER_TASK_SETTING: "6"}):
        deliveries.registry_snapshot(spark, awkward_zone, output_dir=str(output_dir))
    return str(output_dir / "snapshot")


def test_snapshot_layers_join_without_shuffling_or_reading_geometry(
    spark, sample_zone, tmp_path, capsys
):
    for _ in range(2):
        deliveries.registry_snapshot(spark, sample_zone, output_dir=str(tmp_path))
    snapshot_dir = str(tmp_path / "snapshot")
    holdings_df = JOBS["holding_baseline"](spark, snapshot_dir)
    holdings_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("Bucketed: true") == 2 and "hashpartitioning(parcel_id" not in plan
    )
    assert "geom" not in plan and "Python" not in plan
    assert_same_rows(holdings_df, run_reference_sql("holding_baseline", sample_zone))
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("landbase")
    ]


def test_layers_from_different_snapshots_are_not_treated_as_co_bucketed(
    spark, awkward_zone, crowded_snapshot, tmp_path
):
    deliveries.registry_snapshot(spark, awkward_zone, output_dir=str(tmp_path))
    shutil.copytree(
        crowded_snapshot,
        tmp_path / "mixed",
        ignore=shutil.ignore_patterns("subparcels"),
    )
    shutil.copytree(tmp_path / "snapshot/subparcels", tmp_path / "mixed/subparcels")
    assert_same_rows(
        stages.parcel_surface(spark, str(tmp_path / "mixed")),
        run_reference_sql("parcel_surface", awkward_zone),
    )
