"""Partition groups of points into compact spatial tiles small enough for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from landbase.functions.columns import named
from landbase.operators.skew import lookup_join
from landbase.workspace import materialize


def split_into_tiles(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str], max_rows: int
) -> DataFrame:
    """Add a ``tile`` column so that each group has at most ``max_rows`` distinct rows per tile.

    Groups within the limit are assigned to tile 0. Larger groups are split on a grid sized to their
    extent, and oversized cells are subdivided repeatedly, so distant outliers get their own tiles.
    """
    tile_keys = [*keys, "tile"]
    extent = greatest(*(F.max(axis) - F.min(axis) for axis in axes))
    cells_per_axis = ceil(sqrt(2 * count("*") / max_rows))
    grid_aggs = named(
        _n="count(*)",
        _corner=array(*(F.min(axis) for axis in axes)),
        _side=extent * 1.001 / cells_per_axis,
    )
    cell_size = col("_side")
    cell_indices = [
        floor((col(axis) - col("_corner")[i]) / cell_size)
        for i, axis in enumerate(axes)
    ]
    hash_bucket = pmod(
        xxhash64("tile", *points.columns), ceil(2 * col("_n") / max_rows)
    )
    subtile_id = when(cell_size > 0, xxhash64(*cell_indices)).otherwise(hash_bucket)

    pending = points.withColumn("tile", lit(0).cast("long"))
    completed = []
    while True:
        pending = materialize(pending)
        oversized_tiles = materialize(
            pending.groupBy(*tile_keys).agg(*grid_aggs).where(col("_n") > max_rows)
        )
        if oversized_tiles.isEmpty():
            return reduce(DataFrame.unionByName, completed, pending)
        completed.append(lookup_join(pending, oversized_tiles, tile_keys, "left_anti"))
        pending = lookup_join(pending, oversized_tiles, tile_keys, "inner").select(
            *points.columns, xxhash64("tile", subtile_id).alias("tile")
        )
