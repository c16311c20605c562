"""Assemble unordered boundary segments into closed rings."""

from __future__ import annotations

import cmath
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from landbase.functions.columns import Expression
from landbase.functions.rings import to_list_array


def rings_from_segments(segments: Expression) -> Column:
    """Build closed rings of [x, y] points from directed [x0, y0, x1, y1] segments. Duplicate segments count once."""
    return arrow_udf(_build_rings_batch, "array<array<array<double>>>")(segments)


def _build_rings_batch(borders: pa.Array) -> pa.Array:
    endpoints = (
        pc.list_flatten(borders, recursive=True).to_numpy().view(complex).reshape(-1, 2)
    )
    segments_by_row = np.split(
        endpoints, np.cumsum(pc.list_value_length(borders).fill_null(0))
    )[:-1]
    rings_by_row = [
        list(_trace_rings(list(dict.fromkeys(map(tuple, segments.tolist())))))
        for segments in segments_by_row
    ]
    rings = [ring for row_rings in rings_by_row for ring in row_rings]
    points = np.array([point for ring in rings for point in ring], complex)
    nested = to_list_array(pa.array(points.view(float)), np.full(len(points), 2))
    for level in (rings, rings_by_row):
        nested = to_list_array(nested, np.array([len(part) for part in level], int))
    return nested


def _trace_rings(segments: list[tuple[complex, complex]]) -> Iterator[list[complex]]:
    """Traverse the segments, taking the leftmost turn at each junction, and yield a ring whenever a point is revisited."""
    successors = defaultdict(list)
    for start, end in (*segments, *_bridge_gaps(segments)):
        successors[start].append(end)
    for start, _ in segments:
        path, index_by_point = [start], {start: 0}
        while candidates := successors[path[-1]]:
            current = path[-1]
            if len(candidates) > 1 and len(path) > 1:
                candidates.sort(
                    key=lambda end: cmath.phase((end - current) / (current - path[-2]))
                )
            end = candidates.pop()
            if end in index_by_point:
                yield [*path[index_by_point[end] :], end]
                while path[-1] != end:
                    del index_by_point[path.pop()]
            else:
                index_by_point[end] = len(path)
                path.append(end)


def _bridge_gaps(segments: list[tuple[complex, complex]]) -> Iterator[list[complex]]:
    """Connect each dangling end to the nearest unmatched start, closing tiny gaps left by rounding at intersections."""
    start_counts, end_counts = (
        Counter(points) for points in zip(*segments, strict=True)
    )
    unmatched_starts = list((start_counts - end_counts).elements())
    for end in (end_counts - start_counts).elements() if unmatched_starts else ():
        yield [
            end,
            unmatched_starts.pop(np.abs(np.array(unmatched_starts) - end).argmin()),
        ]
