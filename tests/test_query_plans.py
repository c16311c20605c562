"""Tests for the physical plan properties that the main jobs need in order to scale."""

from __future__ import annotations

import re
from collections.abc import Callable
from types import SimpleNamespace

import pytest

from landbase.plans.catalog import JOBS
from landbase.workspace import SHARED_FOLDER_SETTING, shared_folder
from tests.support.settings import spark_settings


@pytest.fixture
def plan_of(spark, sample_zone, capsys) -> Callable[[str], str]:
    """Provide a function that returns a job's physical plan with automatic broadcast joins disabled."""

    def explain_job(job: str) -> str:
        with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            JOBS[job](spark, sample_zone).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_baseline_scans_each_table_once_and_does_not_shuffle_geometry(plan_of):
    plan = plan_of("holding_baseline")
    assert extract_plan_operators(plan).count("Scan") == 3
    assert extract_plan_operators(plan).count("ArrowEvalPython") == 1
    assert "Window" not in extract_plan_operators(plan)
    assert not re.search(r"Exchange\nInput .*geom", plan)
    assert "IsNotNull(itemid)" in plan and "IsNotNull(itemid_txt)" in plan


def capture_executed_plans(spark, job: str, data_dir: str) -> list[str]:
    """Run a job and return the physical plan of each action it triggers."""

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 40, 0), 40
        )
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(executions.apply, range(executions.size()))
        }

    last_execution_id = max(get_recent_plans(), default=-1)
    JOBS[job](spark, data_dir).collect()
    return [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    ]


def test_full_run_reads_and_counts_layers_in_a_single_action(spark, sample_zone):
    (scan_plan,) = [
        plan
        for plan in capture_executed_plans(spark, "baseline_full_run", sample_zone)
        if "parcels.parquet" in plan
    ]
    assert "Join" in scan_plan and "CollectMetrics" in scan_plan


def test_edition_report_scans_parcels_and_plots_once(spark, sample_zone):
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plans = "\n".join(capture_executed_plans(spark, "edition_report", sample_zone))
    assert (
        plans.count("/parcels.parquet") == plans.count("/platform_plots.parquet") == 1
    )


def test_best_source_is_selected_in_final_aggregation(plan_of):
    plan = plan_of("seat_density")
    assert "Window" not in extract_plan_operators(plan)
    assert plan.count("hashpartitioning(holding_id") == 2


@pytest.mark.parametrize(
    "job", ["parcel_surface", "zone_summary", "source_contribution", "holding_turnover"]
)
def test_non_spatial_jobs_do_not_read_geometry(plan_of, job):
    plan = plan_of(job)
    assert "geom" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "job",
    ["integrated_parcels", "territorial_rollup", "seat_heatmap", "edition_series"],
)
def test_jobs_use_only_equi_joins(plan_of, job):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_plan_operators(plan_of(job))
    )


def test_shared_folder_setting_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
