"""Joins that stay spread over the cluster when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from landbase.functions.columns import to_column_map, named
from landbase.workspace import materialize

ROWS_PER_TASK_SETTING = "spark.landbase.rowsPerTask"
BROADCAST_BYTES_SETTING = "spark.landbase.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 << 20
_DEFAULT_ROWS_PER_TASK = 250_000
_MAX_TASKS_PER_KEY = 10_000


def rows_per_task(table: DataFrame) -> int:
    """How many rows or pairs of one key a task should handle before the key is split."""
    return int(
        table.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )


def get_broadcast_limit(table: DataFrame) -> int:
    """How many bytes may be sent to every executor."""
    return int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )


def find_hot_keys(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """A stored table of every key value that has more than ``limit`` rows, with their ``count``."""
    return materialize(rows.groupBy(key).count().where(f"count > {limit}"))


def broadcast_if_small(stored: DataFrame, bytes_per_row: str | int) -> DataFrame:
    """Measure a stored table, and mark it for broadcast if it is small and for a shuffle otherwise.

    Spark's own estimate is the size of compressed files, or that of the plan behind a checkpoint.
    """
    n_bytes = stored.selectExpr(f"coalesce(sum({bytes_per_row}), 0)").first()[0]
    return stored.hint(
        "broadcast" if n_bytes <= get_broadcast_limit(stored) else "merge"
    )


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Deal rows over all cores before work that multiplies them, which Spark would size by their bytes."""
    spark = rows.sparkSession
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(n_shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a table that has few rows per key. Null is a key like any other.

    Adaptive execution splits a hot partition only if both sides come straight from a shuffle and
    nothing later relies on the join's partitioning. A plain equality loses that as soon as a side
    is grouped by the same key; a null-safe one is shuffled on its own terms and always keeps it.
    Whether the table is small enough to broadcast is left to Spark's check of its size.
    """
    own_names = {key: f"_lookup_{key}" for key in keys}
    same_key = expr(
        " AND ".join(f"`{key}` <=> {own}" for key, own in own_names.items())
    )
    return rows.join(table.withColumnsRenamed(own_names), same_key, how).drop(
        *own_names.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    merge_tasks: bool = True,
) -> DataFrame:
    """An inner or left join for keys that may repeat on both sides.

    Few rows can make very many pairs, which adaptive execution does not see coming. The pairs of
    each key are counted first. Those of a hot key are cut into a grid of tiles, so that every pair
    still meets exactly once. Both sides are read twice: pass scans or stored tables.

    Spark merges tasks by the bytes that they read. Without ``merge_tasks``, a join with no hot key keeps all its
    shuffle partitions, for callers that hold much more than those bytes in the same tasks.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A spread join is 'inner' or 'left', not {how!r}")
    tiling = materialize(_compute_salt_counts(left, right, key))
    # Neither side is ever broadcast: Spark's estimate of their size ignores that they were exploded.
    if tiling.isEmpty():
        if not merge_tasks:
            right = right.repartition(
                int(right.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
            )
        return left.join(right.hint("merge"), key, how)
    tiling = broadcast_if_small(tiling, f"64 + octet_length(string({key}))")

    def deal(rows: DataFrame, own: str, other: str) -> DataFrame:
        n_own, n_other = (coalesce(f"_n_{side}", lit(1)) for side in (own, other))
        return (
            lookup_join(rows, tiling, [key])
            .withColumn(f"_{own}", pmod(xxhash64(*rows.columns), n_own))
            .withColumn(f"_{other}", explode(sequence(lit(0), n_other - 1)))
        )

    partners = deal(right, "right", "left").drop("_n_left", "_n_right")
    joined = deal(left, "left", "right").join(
        partners.withColumn("_matched", lit(True)).hint("merge"),
        [key, "_left", "_right"],
        how,
    )
    # A row is only copied if it has many partners, so a copy that found none is not an unmatched row.
    whole = joined.where("_matched OR coalesce(_n_right, 1) = 1")
    return whole.drop("_left", "_right", "_n_left", "_n_right", "_matched")


def _compute_salt_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The keys with too many rows or pairs for one task, and into how many slices to cut each side."""
    limit = rows_per_task(left)
    hot = (
        left.selectExpr(key, "true AS is_left")
        .union(right.selectExpr(key, "false"))
        .where(isnotnull(key))
        .groupBy(key)
        .agg(
            *named(
                on_left="greatest(count_if(is_left), 1)",
                on_right="greatest(count_if(NOT is_left), 1)",
            )
        )
        .withColumns(to_column_map(n_pairs="double(on_left) * on_right"))
        .where(f"n_pairs > {limit}")
    )
    n_tiles = f"least(ceil(n_pairs / {limit}), {_MAX_TASKS_PER_KEY})"
    n_left = f"least(ceil(sqrt({n_tiles} * on_left / on_right)), {n_tiles})"
    return hot.select(
        key, *named(_n_left=n_left, _n_right=f"ceil({n_tiles} / {n_left})")
    )
