"""Test that incrementally updated tables give the same result regardless of batching, failures and reruns."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from landbase.config import REGISTRY
from landbase.plans import editions, updates
from landbase.plans.inputs import Registry
from landbase.sources import stored
from landbase.sources.registry_store import ParcelStore, open_baseline_table
from landbase.sources.stored import TOMBSTONE_COL, KeyedTable
from landbase.sources.tables import EDITS_FEED
from tests.support.compare import assert_same_rows, query, rows, run_reference_sql
from tests.support.stops import InjectedFailure, inject_failure
from tests.support.tables import write_rows, write_tables
from tests.support.worked_example import PARCELS


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_keyed_table_applies_versions_in_order_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], max_change_sets=2
    )
    commits = [
        {"a": 1, None: 2},
        {"b": 3},
        {"a": None},
        {None: 4, "c": None},
        {"a": 5, "b": None},
    ]
    expected = {}
    for version, changes in enumerate(commits):
        change_rows = [(key, value, value is None) for key, value in changes.items()]
        table.commit(
            version,
            spark.createDataFrame(
                change_rows, f"{table.schema}, {TOMBSTONE_COL} boolean"
            ),
        )
        assert dict(rows(table.read(before=version))) == expected
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
    assert_same_rows(table.read(), expected.items())


def test_partially_written_version_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.commit(0, spark.range(1))
    (tmp_path / "0000000001-in-8/bucket=0/kind=full").mkdir(parents=True)
    (tmp_path / "0000000001-in-8/bucket=0/kind=full/part-0.parquet").write_text(
        "cut off"
    )
    assert rows(table.read()) == [(0,)]
    table.commit(1, spark.range(2))
    table.commit(1, spark.range(9))
    assert rows(table.read()) == [(0,), (1,)]


def test_batch_touches_only_its_buckets_and_old_versions_expire(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], max_change_sets=3
    )
    table.commit(0, spark.range(200).selectExpr("id", "0 AS value"))
    initial_files = list_parquet_files(tmp_path)
    key_df = spark.range(7, 8)
    for version in range(1, 21):
        table.commit(version, key_df.selectExpr("id", f"{version} AS value"))

    written_buckets = {
        file.parent.parent.name for file in list_parquet_files(tmp_path) - initial_files
    }
    input_files = table.read(near=key_df).inputFiles()
    assert (
        len(written_buckets) == 1
        and {file.split("/")[-3] for file in input_files} == written_buckets
        and len(input_files) <= 4
    )
    assert table.versions() == [0, 16, 17, 18, 19, 20]
    assert_same_rows(table.read(), [(key, 20 * (key == 7)) for key in range(200)])


def test_small_batch_scans_small_fraction_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, id bigint", ["key"])
    source_df = spark.range(1_000_000).selectExpr(
        "if(id = 0, NULL, 'é' || id) AS key", "id"
    )
    table.commit(0, source_df)
    matched_df = table.read(near=source_df.where("id % 10000 = 0"))
    assert sorted(row.id for row in matched_df.collect()) == list(
        range(0, 1_000_000, 10_000)
    )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 100 <= scan.metrics().apply("numOutputRows").value() <= 60_000


def test_new_table_derives_bucket_count_from_row_count(spark, tmp_path, tiny_tasks):
    KeyedTable(spark, str(tmp_path), "id bigint", ["id"]).commit(0, spark.range(320))
    assert [folder.name for folder in tmp_path.iterdir()] == ["0000000000-in-20"]


def test_table_that_outgrows_its_buckets_is_rebucketed_atomically(
    spark, tmp_path, tiny_tasks
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], max_change_sets=1
    )
    table.commit(0, spark.range(40).selectExpr("id", "0 AS value"))
    table.commit(1, spark.range(30, 480).selectExpr("id", "1 AS value"))
    state_before = {key: int(key >= 30) for key in range(480)}
    changes_df = spark.range(2).selectExpr(
        "id", "2 AS value", f"id = 0 AS {TOMBSTONE_COL}"
    )
    with inject_failure(stored, "write_table", call=1), pytest.raises(InjectedFailure):
        table.commit(2, changes_df)
    assert dict(rows(table.read())) == state_before

    table.commit(2, changes_df)
    assert (tmp_path / "0000000002-in-30").exists() and dict(
        rows(table.read(before=2))
    ) == state_before
    key_df = spark.range(7, 8)
    table.commit(3, key_df.selectExpr("id", "3 AS value"))
    assert dict(rows(table.read())) == {
        key: value for key, value in state_before.items() if key
    } | {1: 2, 7: 3}
    assert (
        rows(table.read(near=key_df)) == [(7, 3)]
        and len(table.read(near=key_df).inputFiles()) == 2
    )
    assert table.versions() == [0, 2, 3] and table.read(before=1).count() == 40


def test_single_hot_key_does_not_increase_bucket_count(spark, tmp_path, tiny_tasks):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "well bigint, id bigint",
        ["well", "id"],
        max_change_sets=1,
    )
    for version in range(3):
        table.commit(
            version,
            spark.range(60 * version, 60 * version + 60).selectExpr("1L AS well", "id"),
        )
    assert (
        all(folder.name.endswith("-in-8") for folder in tmp_path.iterdir())
        and table.read().count() == 180
    )


def test_edit_merge_is_order_independent_and_idempotent(spark, awkward_zone, tmp_path):
    registry = Registry(spark, awkward_zone)
    edits_df = EDITS_FEED.read(spark, awkward_zone)
    store = ParcelStore(spark, str(tmp_path))
    store.start_from(registry.parcels())
    for batch_filter in ("edit_kind = 'delete'", "edit_id > 50", "edit_id < 100"):
        store.merge(edits_df.where(batch_filter), registry.classes)
    assert_same_rows(
        store.parcels(), run_reference_sql("registry_upsert", awkward_zone)
    )


def test_upsert_resumes_after_failure_and_quarantines_invalid_edits(
    spark, awkward_zone, tmp_path
):
    with inject_failure(KeyedTable, "commit", call=3), pytest.raises(InjectedFailure):
        updates.registry_upsert(spark, awkward_zone, output_dir=str(tmp_path))
    resumed_df = updates.registry_upsert(spark, awkward_zone, output_dir=str(tmp_path))
    assert_same_rows(resumed_df, run_reference_sql("registry_upsert", awkward_zone))
    invalid_edits_sql = """
        SELECT DISTINCT edit_id FROM registry_edits
        WHERE itemid IS NULL OR edit_kind NOT IN ('upsert', 'delete')"""
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_edits"))
    assert_same_rows(
        quarantined_df.select("edit_id"), query(awkward_zone, invalid_edits_sql)
    )

    files_before = list_parquet_files(tmp_path / "parcel_state")
    updates.registry_upsert(spark, awkward_zone, output_dir=str(tmp_path))
    assert list_parquet_files(tmp_path / "parcel_state") == files_before


def test_baseline_refresh_is_atomic_and_idempotent(spark, awkward_zone, tmp_path):
    table = open_baseline_table(spark, str(tmp_path))
    with inject_failure(KeyedTable, "commit", call=2), pytest.raises(InjectedFailure):
        updates.baseline_refresh(spark, awkward_zone, output_dir=str(tmp_path))
    assert_same_rows(table.read(), run_reference_sql("holding_baseline", awkward_zone))
    for _ in range(2):
        changes_df = updates.baseline_refresh(
            spark, awkward_zone, output_dir=str(tmp_path)
        )
        assert_same_rows(
            changes_df, run_reference_sql("baseline_refresh", awkward_zone)
        )
        assert_same_rows(
            table.read(),
            changes_df.where("change_kind != 'removed'").drop("change_kind"),
        )
        assert table.versions() == [0, 1]


def test_backfill_builds_only_incomplete_or_requested_editions(
    spark, awkward_zone, tmp_path
):
    def run_backfill(registry=REGISTRY, rebuild=()):
        return editions.edition_backfill(
            spark, awkward_zone, registry, rebuild, str(tmp_path)
        )

    with inject_failure(editions, "write_table", call=10), pytest.raises(
        InjectedFailure
    ):
        run_backfill()
    files_before = list_parquet_files(tmp_path)
    assert_same_rows(
        run_backfill(), run_reference_sql("edition_backfill", awkward_zone)
    )
    assert (
        len({file.parent.name for file in files_before ^ list_parquet_files(tmp_path)})
        == 1
    )

    files_before = list_parquet_files(tmp_path)
    run_backfill(rebuild=[2024])
    assert {
        file.parent.name for file in files_before ^ list_parquet_files(tmp_path)
    } == {"edition=2024"}

    rebuilt_df = run_backfill(replace(REGISTRY, eligible_classes=("Nothing",)))
    assert rows(rebuilt_df.select("uaa_ha").distinct()) == [(0.0,)]
    edition_classes_df = spark.read.parquet(str(tmp_path / "edition_classes"))
    assert rows(edition_classes_df.select("cover_label").distinct()) == [("Nothing",)]


def test_backfill_rebuilds_edition_when_source_layer_changes(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", parcels=PARCELS)
    output_dir = str(tmp_path / "out")
    assert (
        editions.edition_backfill(spark, data_dir, output_dir=output_dir).count() == 9
    )
    write_rows(tmp_path / "data/parcels.parquet", "parcels", PARCELS[:1])
    assert (
        editions.edition_backfill(spark, data_dir, output_dir=output_dir).count() == 1
    )
