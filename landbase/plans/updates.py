"""Jobs that incrementally update stored tables from the registry's change feed.

The feed contains the changes since an edition, so each new edition needs a new output folder. A job
rejects a folder that was initialised from different layers, classes or configuration.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from landbase.config import REGISTRY, RegistrySource
from landbase.operators import edits, geometry, lineage, seats
from landbase.operators.skew import lookup_join
from landbase.operators.surface import PARCEL_TYPES
from landbase.plans.inputs import Registry
from landbase.sources.fingerprints import bind_folder_to_inputs
from landbase.sources.folders import (
    resolve_output_folder,
    write_table_if_absent,
    write_table,
)
from landbase.sources.registry_store import ParcelStore, open_baseline_table
from landbase.sources.stored import TOMBSTONE_COL
from landbase.sources.tables import EDITS_FEED
from landbase.workspace import materialize, materialize_all, run_concurrently


def registry_upsert(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    n_batches: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the change feed into the stored parcel table, and return that table.

    Maintains ``parcel_state``, merging the edits in ``n_batches`` batches by arrival time, and writes
    ``quarantined_edits``. Reruns merge only new edits, so an interrupted job can safely be restarted.
    """
    reader = Registry(spark, data_dir, registry)
    feed = EDITS_FEED.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "registry_upsert")
    store = ParcelStore(spark, folder)
    parcels = reader.parcels()
    bind_folder_to_inputs(spark, folder, reader.fingerprint())
    run_concurrently(
        spark,
        lambda: store.start_from(parcels),
        lambda: write_table(
            edits.get_rejected_edits(feed), folder, "quarantined_edits"
        ),
    )
    for batch in _split_by_arrival_time(store.unmerged(feed), n_batches):
        store.merge(batch, reader.classes)
    return store.parcels()


def baseline_refresh(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored baseline, and return each holding's change since the edition.

    The first run writes ``edition_parcels`` and ``baseline``; later runs do not reread the layers.
    Only holdings affected by an edit are rebuilt, and the baseline's last committed version stays
    readable throughout. Writes ``baseline_changes``.
    """
    reader = Registry(spark, data_dir, registry)
    feed = EDITS_FEED.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "baseline_refresh")
    bind_folder_to_inputs(spark, folder, reader.fingerprint())
    parcels = write_table_if_absent(
        reader.parcels().select(*PARCEL_TYPES), folder, "edition_parcels"
    )
    table = open_baseline_table(spark, folder)
    _, (affected, rebuilt) = run_concurrently(
        spark,
        lambda: table.commit(0, seats.holding_baseline(parcels)),
        lambda: _rebuild_affected_holdings(parcels, feed, reader),
    )

    def diff_against(baseline: DataFrame) -> DataFrame:
        before = baseline.join(affected, "holding_id", "left_semi")
        return edits.compare_baselines(before, rebuilt).where("change_kind != 'same'")

    edition_baseline = table.read(before=1)
    uncommitted, changes = run_concurrently(
        spark,
        lambda: materialize(diff_against(table.read())),
        lambda: write_table(diff_against(edition_baseline), folder, "baseline_changes"),
    )
    if not uncommitted.isEmpty():
        with_tombstones = uncommitted.withColumn(
            TOMBSTONE_COL, col("change_kind") == "removed"
        )
        table.commit(table.versions()[-1] + 1, with_tombstones)
    unchanged = edition_baseline.join(changes, "holding_id", "left_anti")
    return changes.unionByName(unchanged.withColumn("change_kind", lit("same")))


def parcel_holder_history(
    spark: SparkSession,
    data_dir: str,
    registry: RegistrySource = REGISTRY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build each parcel's holder history as validity periods. Writes ``holder_history``."""
    holders = (
        Registry(spark, data_dir, registry)
        .bare_parcels()
        .select("parcel_id", "holding_id")
    )
    history = edits.holder_history(
        materialize(holders), EDITS_FEED.read(spark, data_dir)
    )
    folder = resolve_output_folder(spark, output_dir, "parcel_holder_history")
    return write_table(history, folder, "holder_history")


def parcel_lineage(
    spark: SparkSession, data_dir: str, registry: RegistrySource = REGISTRY
) -> DataFrame:
    """Trace split and renumbered parcels back to their original key and its holder."""
    parents = lineage.get_parcel_parents(EDITS_FEED.read(spark, data_dir))
    return lineage.resolve_parcel_lineage(
        parents, Registry(spark, data_dir, registry).bare_parcels()
    )


def _rebuild_affected_holdings(
    parcels: DataFrame, feed: DataFrame, reader: Registry
) -> tuple[DataFrame, DataFrame]:
    """Return the holdings affected by any edit, and rebuilt baseline rows for those that still have parcels."""
    latest_edits = edits.get_latest_edits(
        geometry.parcel_centroids(feed, reader.source.epsg)
    )
    edited, affected = materialize_all(
        edits.build_edited_parcels(latest_edits, reader.classes),
        edits.find_affected_holdings(parcels, feed),
    )
    affected_parcels = lookup_join(
        edits.apply_edits(parcels, edited), affected, ["holding_id"], "left_semi"
    )
    return affected, materialize(seats.holding_baseline(affected_parcels))


def _split_by_arrival_time(feed: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Yield the feed in batches covering equal arrival-time intervals, oldest first."""
    arrival_micros = unix_micros("received_at")
    min_micros, max_micros = feed.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_micros is not None:
        interval = (max_micros - min_micros) // n_batches + 1
        for start in range(min_micros, max_micros + 1, interval):
            bounds = (
                timestamp_micros(lit(micros))
                for micros in (start, start + interval - 1)
            )
            yield feed.where(col("received_at").between(*bounds))
