"""Apply the registry's change data capture (CDC) feed.

Conflicts on a key are resolved as last-write-wins by ``edited_at``, then ``edit_id``, regardless of arrival
time. Deleted keys are kept as tombstones, so merges are idempotent and independent of batching and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from landbase.config import BASELINE_COLUMNS
from landbase.functions.columns import to_column_map, named, make_struct, inline_structs
from landbase.functions.numbers import round_hectares
from landbase.operators.ordering import OrderedGroups
from landbase.operators.surface import (
    COVER_MEASURES,
    flag_eligible,
    explode_pieces,
    drop_null_holdings,
)

UPSERT, DELETE = "upsert", "delete"

_FEED_COLUMNS = ("edit_id", "edited_at", "received_at", "edit_kind", "parent_id")


def is_valid_edit() -> Column:
    """Return a predicate for edits with a non-null key and an ``edit_kind`` that exactly matches a known kind."""
    return expr(f"edit_kind IN ('{UPSERT}', '{DELETE}') AND parcel_id IS NOT NULL")


def get_rejected_edits(edits: DataFrame) -> DataFrame:
    """Return the invalid edits, deduplicated by ``edit_id``, with a rejection ``reason``."""
    reason = when(col("edit_kind").isin(UPSERT, DELETE), "no_key").otherwise(
        "unknown_kind"
    )
    return (
        edits.where(~is_valid_edit())
        .dropDuplicates(["edit_id"])
        .withColumn("reason", reason)
    )


def get_latest_edits(edits: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return the latest edit per key with the resulting parcel columns, which are null if ``is_deleted``.

    ``extra_aggs`` are additional aggregates over each key's valid edits. Also supports streaming DataFrames.
    """
    parcel = struct(*edits.drop("parcel_id", *_FEED_COLUMNS).columns)
    version = make_struct(last_edited_at="edited_at", last_edit_id="edit_id")
    latest_parcel = max_by(when(col("edit_kind") == UPSERT, parcel), version)
    edits_by_key = edits.where(is_valid_edit()).groupBy("parcel_id")
    return edits_by_key.agg(
        *named(last=F.max(version), parcel=latest_parcel, **extra_aggs)
    ).select(
        "parcel_id",
        *extra_aggs,
        "last.last_edit_id",
        "last.last_edited_at",
        col("parcel").isNull().alias("is_deleted"),
        "parcel.*",
    )


def build_edited_parcels(latest_edits: DataFrame, classes: DataFrame) -> DataFrame:
    """Aggregate the ``pieces`` of each latest edit into the parcel's UAA and sub-parcel counts."""
    subparcels = flag_eligible(explode_pieces(latest_edits), classes)
    parcels = subparcels.groupBy(*latest_edits.drop("pieces").columns).agg(
        *named(**COVER_MEASURES)
    )
    null_if_deleted = {name: f"if(is_deleted, NULL, {name})" for name in COVER_MEASURES}
    return parcels.withColumns(
        to_column_map(**null_if_deleted, area_ha=round_hectares("area_ha"))
    )


def build_initial_state(parcels: DataFrame) -> DataFrame:
    """Build the initial state table, which edits are merged into, from an edition's parcels."""
    version_types = {"last_edit_id": "bigint", "last_edited_at": "timestamp"}
    null_version_columns = {
        name: lit(None).cast(dtype) for name, dtype in version_types.items()
    }
    return parcels.withColumns(null_version_columns | {"is_deleted": lit(False)})


def get_effective_changes(
    state: DataFrame, edits: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return the edited parcels that are newer than the state, with any existing row in ``replaces``."""
    edited_parcels = build_edited_parcels(get_latest_edits(edits), classes)
    # Semi-join on the edited keys first, so Spark can broadcast a small batch and avoid shuffling the state.
    affected_state = state.join(
        edits.select("parcel_id").distinct(), "parcel_id", "left_semi"
    )
    existing_rows = affected_state.select(
        "parcel_id", struct(*state.columns).alias("replaces")
    )
    new_version, old_version = (
        struct(f"{prefix}last_edited_at", f"{prefix}last_edit_id")
        for prefix in ("", "replaces.")
    )
    is_newer = col("replaces.last_edit_id").isNull() | (new_version > old_version)
    return edited_parcels.join(existing_rows, "parcel_id", "left").where(is_newer)


def apply_edits(parcels: DataFrame, edited_parcels: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``edited_parcels`` to an edition's parcels."""
    unedited_parcels = parcels.join(
        edited_parcels.select("parcel_id"), "parcel_id", "left_anti"
    )
    return unedited_parcels.unionByName(
        edited_parcels.where(~col("is_deleted")).select(*parcels.columns)
    )


def find_affected_holdings(parcels: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the holdings that had an edited parcel in the edition or were assigned one by any valid edit."""
    valid_edits = edits.where(is_valid_edit())
    original_parcels = parcels.join(
        valid_edits.select("parcel_id").distinct(), "parcel_id", "left_semi"
    )
    return drop_null_holdings(
        original_parcels.select("holding_id").union(valid_edits.select("holding_id"))
    ).distinct()


def compare_baselines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return every holding in either baseline with its new values and its ``change_kind``."""
    values = struct(*BASELINE_COLUMNS[1:])
    joined = old.select("holding_id", values.alias("old")).join(
        new.select("holding_id", values.alias("new")), "holding_id", "full"
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") == col("new"), "same")
        .otherwise("changed")
    )
    return joined.select("holding_id", "new.*", change_kind.alias("change_kind"))


def holder_history(parcels: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each parcel's holder from the edition and all edits.

    Each holder change closes one period and opens the next, so periods are derived by numbering
    the changes. The edition's initial period has a null ``valid_from``, and an open period a null ``valid_to``.
    """
    is_upsert = col("edit_kind") == UPSERT
    edit_events = edits.where(is_valid_edit()).select(
        "parcel_id",
        "edited_at",
        "edit_id",
        when(is_upsert, struct("holding_id")).alias("holder"),
    )
    edit_events = edit_events.distinct()
    edited_keys = edit_events.select("parcel_id").distinct()
    initial_holders = parcels.select("parcel_id", struct("holding_id").alias("holder"))
    events = edit_events.unionByName(
        initial_holders.join(edited_keys, "parcel_id", "left_semi"),
        allowMissingColumns=True,
    )

    holder = col("holder")
    previous_holder = col("former")
    holder_changed = ~holder.eqNullSafe(previous_holder)
    changes = (
        OrderedGroups.of(events, ["parcel_id"], ["edited_at", "edit_id"])
        .previous("former", holder)
        .running_count("n_opened", holder_changed & holder.isNotNull())
        .rows()
        .where(holder_changed)
    )
    opened_period = when(holder.isNotNull(), col("n_opened"))
    closed_period = when(
        previous_holder.isNotNull(), col("n_opened") - holder.isNotNull().cast("int")
    )
    boundaries = [
        make_struct(period_no=opened_period, opens="true"),
        make_struct(period_no=closed_period, opens="false"),
    ]
    is_start = col("opens")
    periods = (
        changes.select("parcel_id", "holder", "edited_at", inline_structs(boundaries))
        .where(col("period_no").isNotNull())
        .groupBy("parcel_id", col("period_no").cast("int").alias("period_no"))
        .agg(
            *named(
                holding_id=F.max(when(is_start, holder.holding_id)),
                valid_from=F.max(when(is_start, col("edited_at"))),
                valid_to=F.max(when(~is_start, col("edited_at"))),
            )
        )
    )
    unedited_periods = initial_holders.join(
        edited_keys, "parcel_id", "left_anti"
    ).select("parcel_id", lit(1).alias("period_no"), "holder.holding_id")
    return periods.unionByName(unedited_periods, allowMissingColumns=True)
