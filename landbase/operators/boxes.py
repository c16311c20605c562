"""Spatial join of intersecting bounding boxes, implemented as an equi-join on grid cells.

The grids form a hierarchy. A box's *level* is the finest grid in which it spans only a few cells, so
an outlier vertex cannot blow up the join. Each pair is matched at the coarser of its two levels, where
the larger box is the *host* and the smaller is the *guest*. Guests are never joined to each other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when, xxhash64

from landbase.functions.columns import named, make_struct
from landbase.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    rows_per_task,
    salted_join,
)

# Cells are a few parcels wide. Their size affects performance only, not results.
CELL_M = 250.0
CELL_DEGREES = 0.003

_LEVEL_SCALE_FACTOR = 8.0


def join_intersecting_boxes(
    left: DataFrame, right: DataFrame, cell_size: float, within: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of rows whose ``box`` structs intersect exactly once, as structs ``left`` and ``right``.

    The ``within`` columns are additional null-safe join keys. Both sides are scanned several times, so
    pass materialized DataFrames.
    """
    level = _grid_level("box", cell_size)
    left = left.select(*named(left="struct(*)", level=level))
    right = right.select(*named(right="struct(*)", level=level))
    grids = _get_active_grids(left, right)
    candidate_pairs = salted_join(
        _explode_to_cells(left, "left", grids, cell_size, within),
        _explode_to_cells(right, "right", grids, cell_size, within).select(
            "right", "cell"
        ),
        "cell",
    )
    return _filter_to_reference_cell(candidate_pairs, within)


def self_join_intersecting_boxes(df: DataFrame, cell_size: float) -> DataFrame:
    """Self-join a materialized DataFrame like ``join_intersecting_boxes``, with half the shuffle.

    A join would shuffle every row once per side. Instead, the rows of each sparse cell are grouped in one
    shuffle and paired locally. Hot cells and boxes at coarser levels still use a join.
    """
    level = _grid_level("box", cell_size)
    cells = _explode_to_cells(
        df.select(*named(left="struct(*)", level=level)),
        "left",
        [("left", 0)],
        cell_size,
        (),
    )
    hot_cells = broadcast_if_small(
        find_hot_keys(cells, "cell", math.isqrt(rows_per_task(df))), bytes_per_row=32
    )
    sparse_rows, hot_rows = (
        lookup_join(cells, hot_cells, ["cell"], how)
        for how in ("left_anti", "left_semi")
    )
    boxes_by_cell = sparse_rows.groupBy("grid", "cell_x", "cell_y").agg(
        *named(in_cell="collect_list(left)")
    )
    sparse_pairs = boxes_by_cell.withColumn("left", explode("in_cell")).withColumn(
        "right", explode("in_cell")
    )
    hot_pairs = salted_join(
        hot_rows, hot_rows.select("cell", *named(right="left")), "cell"
    )

    large_box_pairs = join_intersecting_boxes(df.where(f"{level} > 0"), df, cell_size)
    original = "struct(left, right)"
    swapped = "struct(right AS left, left AS right)"
    orderings = f"if({_grid_level('right.box', cell_size)} > 0, array({original}), array({original}, {swapped}))"
    small_box_pairs = _filter_to_reference_cell(sparse_pairs).union(
        _filter_to_reference_cell(hot_pairs)
    )
    return small_box_pairs.union(large_box_pairs.selectExpr(f"inline({orderings})"))


def join_boxes_across_groups(
    df: DataFrame, max_group_no: int, cell_size: float
) -> DataFrame:
    """Self-join like ``join_intersecting_boxes``, but never pair rows with the same ``group_no``.

    Two distinct group numbers have exactly one highest differing bit, so each pair is joined once, on that bit.
    """
    by_bit = df.selectExpr(
        "*", f"explode(sequence(0, {max_group_no.bit_length() - 1})) AS bit"
    )
    keyed = by_bit.selectExpr("*", "shiftright(group_no, bit + 1) AS higher_bits")
    lower_groups, higher_groups = (
        keyed.where(f"getbit(group_no, bit) = {value}") for value in (0, 1)
    )
    return join_intersecting_boxes(
        lower_groups, higher_groups, cell_size, within=["bit", "higher_bits"]
    )


def boxes_intersect(a: str, b: str) -> str:
    """Return a SQL predicate that is true if two boxes overlap or touch."""
    return f"{a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax AND {a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax"


def _grid_level(box: str, cell_size: float) -> str:
    span_in_cells = (
        f"greatest({box}.xmax - {box}.xmin, {box}.ymax - {box}.ymin) / {cell_size}"
    )
    return f"floor(log({_LEVEL_SCALE_FACTOR}, greatest({span_in_cells}, 1)))"


def _filter_to_reference_cell(
    pairs: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate intersecting pairs by keeping only the cell containing their intersection's lower-left corner."""
    conditions = [
        "cell_x = floor(greatest(left.box.xmin, right.box.xmin) / grid.size)",
        "cell_y = floor(greatest(left.box.ymin, right.box.ymin) / grid.size)",
        *(f"left.{name} <=> right.{name}" for name in within),
    ]
    return pairs.where(
        " AND ".join([boxes_intersect("left.box", "right.box"), *conditions])
    ).select("left", "right")


def _get_active_grids(left: DataFrame, right: DataFrame) -> list[tuple[str, int]]:
    """Return each (host side, level) that has guests. Safe to collect: doubles allow fewer than 350 levels."""
    side_levels = left.select(lit("left"), "level").union(
        right.select(lit("right"), "level")
    )
    used_levels = sorted(side_levels.distinct().collect())
    return [
        (host, level)
        for host, level in used_levels
        if any(
            side != host and guest_level <= _max_guest_level(host, level)
            for side, guest_level in used_levels
        )
    ]


def _max_guest_level(host: str, level: int) -> int:
    """Return the highest guest level a host can match. When levels are equal, the left box is the host."""
    return level if host == "left" else level - 1


def _explode_to_cells(
    boxes: DataFrame,
    side: str,
    grids: Sequence[tuple[str, int]],
    cell_size: float,
    within: Sequence[str],
) -> DataFrame:
    """Explode each box to one row per ``cell`` it touches, in each ``grid`` where it is a host or guest."""
    box_level, grid_exprs = col("level"), []
    for grid_no, (host, level) in enumerate(grids):
        in_grid = (
            box_level == level
            if host == side
            else box_level <= _max_guest_level(host, level)
        )
        grid_exprs.append(
            when(
                in_grid,
                make_struct(
                    number=lit(grid_no),
                    size=lit(cell_size * _LEVEL_SCALE_FACTOR**level),
                ),
            )
        )

    def explode_axis(axis: str) -> Column:
        first, last = (
            f"floor({side}.box.{axis}{bound} / grid.size)" for bound in ("min", "max")
        )
        return expr(f"explode(sequence({first}, {last}))")

    return (
        (boxes if grids else boxes.limit(0))
        .withColumn(
            "grid",
            explode(array(*grid_exprs).cast("array<struct<number:int,size:double>>")),
        )
        .where("grid IS NOT NULL")
        .withColumn("cell_x", explode_axis("x"))
        .withColumn("cell_y", explode_axis("y"))
        .withColumn(
            "cell",
            xxhash64(
                "grid.number", "cell_x", "cell_y", *(f"{side}.{c}" for c in within)
            ),
        )
    )
