"""Persistent parcel state and baseline tables that the change feed is merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landbase.operators import edits
from landbase.operators.export import BASELINE_SCHEMA
from landbase.operators.surface import PARCEL_TYPES, SURFACE_COLUMNS
from landbase.sources.folders import join_path
from landbase.sources.stored import BatchLog, KeyedTable

_SCHEMA = (
    ", ".join(f"{name} {PARCEL_TYPES[name]}" for name in SURFACE_COLUMNS)
    + ", last_edit_id bigint, last_edited_at timestamp, is_deleted boolean"
)


class ParcelStore:
    """The ``parcel_state`` table. Deleted keys stay as tombstones so late-arriving older edits cannot restore them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, join_path(folder, "parcel_state"), _SCHEMA, ["parcel_id"]
        )
        self._merged = BatchLog(
            spark, join_path(folder, "merged_edits"), "edit_id bigint"
        )

    def start_from(self, parcels_df: DataFrame) -> None:
        """Commit an edition's parcels as version 0. No-op if the store is already initialized."""
        self._table.commit(0, edits.build_initial_state(parcels_df))

    def merge(self, batch_df: DataFrame, classes_df: DataFrame) -> None:
        """Apply a batch of edits as the next version. Previously merged edits have no effect."""
        version = max(self._table.versions(), default=0) + 1
        self.commit(version, self.changes(batch_df, classes_df, version))
        self._merged.append(version, batch_df)

    def unmerged(self, feed_df: DataFrame) -> DataFrame:
        """Return the edits in the change feed that no completed ``merge`` has processed."""
        return feed_df.join(self._merged.read(), "edit_id", "left_anti")

    def changes(
        self, batch_df: DataFrame, classes_df: DataFrame, version: int
    ) -> DataFrame:
        """Return the rows changed by applying a batch as ``version``, each with its previous row in ``replaces``."""
        state_df = self._table.read(before=version, near=batch_df)
        return edits.get_effective_changes(state_df, batch_df.drop("geom"), classes_df)

    def commit(self, version: int, changes_df: DataFrame) -> None:
        """Commit the changes as ``version``. No-op if that version is already committed."""
        self._table.commit(version, changes_df)

    def parcels(self) -> DataFrame:
        """Return the current, non-deleted parcels with their ``last_edit_id``, if any."""
        state_df = self._table.read()
        return state_df.where(~col("is_deleted")).select(
            *SURFACE_COLUMNS, "last_edit_id"
        )


def open_baseline_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the ``baseline`` table in ``folder``. Version 0 is the edition's baseline; each refresh adds a version."""
    return KeyedTable(
        spark, join_path(folder, "baseline"), BASELINE_SCHEMA, ["holding_id"]
    )
