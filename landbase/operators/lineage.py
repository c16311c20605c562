"""Parcel lineage: trace split and renumbered parcels back to their root key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from landbase.functions.columns import named
from landbase.operators.edits import UPSERT
from landbase.operators.skew import lookup_join
from landbase.operators.surface import drop_null_parcel_keys
from landbase.workspace import materialize_as_table

_JUMPS_PER_PASS = 3


def get_parcel_parents(edits: DataFrame) -> DataFrame:
    """Return each parcel's ``parent_id`` from its earliest upsert with a non-null parent."""
    upserts = drop_null_parcel_keys(edits).where(
        (col("edit_kind") == UPSERT) & col("parent_id").isNotNull()
    )
    earliest_parent = min_by("parent_id", struct("edited_at", "edit_id"))
    return upserts.groupBy("parcel_id").agg(earliest_parent.alias("parent_id"))


def resolve_parcel_lineage(parents: DataFrame, parcels: DataFrame) -> DataFrame:
    """Resolve each parcel's root key, depth and root holding; all are null if its ancestry has a cycle.

    Uses pointer jumping, so a chain of length n takes O(log n) passes. Depths are contiguous, so
    once a pass resolves no new parcels, the remaining ones must be in a cycle or descend from one.
    """
    ancestors = materialize_as_table(
        parents.select(
            "*", *named(ancestor="parent_id", depth=lit(1.0), at_root="false")
        )
    )
    n_resolved = 0
    while True:
        ancestors = materialize_as_table(_jump_to_ancestors(ancestors))
        prev_n_resolved = n_resolved
        n_resolved = ancestors.where("at_root").count()
        if n_resolved == prev_n_resolved:
            break

    at_root = col("at_root")
    lineage = ancestors.select(
        "parcel_id",
        "parent_id",
        *named(
            root_id=when(at_root, col("ancestor")),
            depth=when(at_root, col("depth")).cast("int"),
        ),
    )
    root_holdings = parcels.select(
        *named(root_id="parcel_id", root_holding_id="holding_id")
    )
    return lookup_join(lineage, root_holdings, ["root_id"]).withColumn(
        "in_cycle", isnull("root_id")
    )


def _jump_to_ancestors(ancestors: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass over unresolved parcels. Depth is a double because cycles inflate it."""
    pointers = ancestors.select(
        col("parcel_id").alias("ancestor"),
        struct("ancestor", "depth", "at_root").alias("next"),
    )
    next_hop = col("next")
    unresolved = ancestors.where(~col("at_root"))
    for _ in range(_JUMPS_PER_PASS):
        unresolved = lookup_join(unresolved, pointers, ["ancestor"]).select(
            "parcel_id",
            "parent_id",
            *named(
                ancestor=coalesce(next_hop.ancestor, "ancestor"),
                depth=col("depth") + zeroifnull(next_hop.depth),
                at_root=next_hop.isNull() | next_hop.at_root,
            ),
        )
    return ancestors.where("at_root").unionByName(unresolved)
