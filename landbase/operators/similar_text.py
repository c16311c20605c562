"""Exact string similarity join for an edit distance of at most two.

Each string is split into equal segments. Two edits change at most two segments, so similar strings
match on everything before, between and after some pair of masked segments, which gives an
equi-join key. Strings that share a hot key, such as a common company prefix, differ only in the two
masked segments, so the same blocking is applied recursively to those instead of comparing all pairs.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    from_json,
    length,
    levenshtein,
    lit,
    substring,
    when,
    xxhash64,
)

from landbase.functions.columns import named
from landbase.operators.skew import lookup_join, rows_per_task, repartition_across_cores
from landbase.workspace import materialize

MAX_EDITS = 2

_N_SEGMENTS = 5
# Each mask holds the indices of the two masked segments and each one's length delta between the strings.
_BASE_MASKS = [[i, j, 0, 0] for i, j in combinations(range(_N_SEGMENTS), 2)]
_PROBE_MASKS = [
    [i, i + 1, 0, delta] for i in range(_N_SEGMENTS - 1) for delta in range(-2, 3)
] + [
    [i, j, first_delta, second_delta]
    for i, j in combinations(range(_N_SEGMENTS), 2)
    for first_delta in (-1, 0, 1)
    for second_delta in (-1, 0, 1)
    if j > i + 1
]


def join_within_two_edits(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct ``left``, ``right`` string pairs within two edits, with their ``edit_distance``.

    The inputs must have a ``left`` and a ``right`` column respectively. The left side generates seven
    times as many join keys, so it should be the smaller one.
    """
    hot_key_threshold = math.isqrt(rows_per_task(left)) // 4 + 1
    masks = {"left": _PROBE_MASKS, "right": _BASE_MASKS}
    pending = {
        side: df.select(side, *named(key=lit(0).cast("long"), rest=side)).distinct()
        for side, df in (("left", left), ("right", right))
    }
    candidates = []
    while True:
        keyed = {
            side: _mask_segment_pairs(df, masks[side]) for side, df in pending.items()
        }
        hot_keys = materialize(_find_hot_keys(keyed["right"], hot_key_threshold))
        is_last_pass = hot_keys.isEmpty()
        non_hot_rows = (
            keyed["right"]
            if is_last_pass
            else lookup_join(keyed["right"], hot_keys, ["key"], "left_anti")
        )
        right_rows = non_hot_rows.select("key", "right").hint("merge")
        candidates.append(keyed["left"].join(right_rows, "key").select("left", "right"))
        if is_last_pass:
            break
        pending = {
            side: materialize(
                lookup_join(df, hot_keys, ["key"], "left_semi").distinct()
            )
            for side, df in keyed.items()
        }
    scored_pairs = reduce(DataFrame.union, candidates).withColumn(
        "edit_distance", levenshtein("left", "right", MAX_EDITS)
    )
    return scored_pairs.where(col("edit_distance") >= 0).distinct()


def _find_hot_keys(keyed: DataFrame, threshold: int) -> DataFrame:
    """Return keys with more than ``threshold`` strings whose masked part is long enough to split further."""
    key_counts = keyed.groupBy("key").agg(
        *named(n_texts=f"count_if(length(rest) > {MAX_EDITS})")
    )
    return key_counts.where(col("n_texts") > threshold).select("key")


def _mask_segment_pairs(df: DataFrame, masks: list[list[int]]) -> DataFrame:
    """Emit a row per mask, hashing the unmasked part of ``rest`` into ``key`` and keeping the masked part."""
    i, j, first_delta, second_delta = (col("mask")[n] for n in range(4))
    size = col("size")
    base_size = size - first_delta - second_delta

    def segment_start(segment: Column) -> Column:
        return (segment * base_size / _N_SEGMENTS).cast("int")

    def slice_rest(start: Column, end: Column) -> Column:
        return substring("rest", start + 1, end - start)

    offsets = {
        "hide_from": segment_start(i),
        "show_from": segment_start(i + 1) + first_delta,
        "show_to": segment_start(j) + first_delta,
        "hide_to": segment_start(j + 1) + first_delta + second_delta,
    }
    first_start, first_end, second_start, second_end = map(col, offsets)
    is_adjacent = j == i + 1
    is_valid = when(is_adjacent, first_start <= second_end).otherwise(
        (first_start <= first_end) & (second_start <= second_end)
    )
    unmasked = (
        slice_rest(lit(0), first_start),
        slice_rest(first_end, second_start),
        slice_rest(second_end, size),
    )
    masked = when(is_adjacent, slice_rest(first_start, second_end)).otherwise(
        concat(slice_rest(first_start, first_end), slice_rest(second_start, second_end))
    )
    mask_array = from_json(lit(str(masks)), "array<array<int>>")
    return (
        repartition_across_cores(df)
        .withColumn("size", length("rest"))
        .withColumn("mask", explode(mask_array))
        .withColumns(offsets)
        .where((base_size >= 0) & is_valid)
        .withColumns(
            {"key": xxhash64("key", base_size, i, j, *unmasked), "rest": masked}
        )
        .select(*df.columns)
    )
