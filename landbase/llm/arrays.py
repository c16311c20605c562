"""NumPy and Arrow helpers for the work that tasks do on batches of texts.

Many short lists are held as one flat array and its ``bounds``: list i is ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in portions whose temporary arrays stay in the processor's cache.
MAX_BATCH_BYTES = 1 << 18

_CODE_POINT_BITS = 21


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of ``text``. No text is ever cut."""
    for batch in batches:
        for first, last in chunk_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(first, last - first)


def split_batches_by_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_rows``."""
    for batch in batches:
        for first in range(0, len(batch), max_rows):
            yield batch.slice(first, max_rows)


def chunk_by_budget(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive runs that exceed the budget by less than their last item."""
    return pairwise(find_run_offsets(sizes_to_offsets(sizes)[:-1] // budget).tolist())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of lists of the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For every element of the flat array, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` up to each size, one range after another."""
    bounds = sizes_to_offsets(sizes)
    places = np.repeat(starts - bounds[:-1], sizes)
    places += np.arange(bounds[-1])
    return places


def count_values_per_list(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of each list in ascending order, how often each occurs, and their bounds."""
    ordered = values.copy()
    edges = np.flatnonzero(_sort_lists_in_place(ordered, bounds))
    return ordered[edges[:-1]], np.diff(edges), np.searchsorted(edges, bounds)


def deduplicate_lists(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``tally`` without the counts, in less memory: the given array is sorted in place."""
    is_new = _sort_lists_in_place(values, bounds)[:-1]
    return values[is_new], bounds - np.searchsorted(np.flatnonzero(~is_new), bounds)


def find_in_sorted(
    known: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The indexes of the values that a sorted array has, and where it has them."""
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = np.searchsorted(known, values)
    found = np.flatnonzero(known.take(places, mode="clip") == values)
    return found, places[found]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each integer. The constants are those of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_segments(chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty run of bytes or code points."""
    lengths = np.diff(bounds)
    hashes = np.empty(len(lengths), np.uint64)
    for first, last in chunk_by_budget(lengths, MAX_BATCH_BYTES):
        placed_chars = concat_ranges(0, lengths[first:last])
        placed_chars <<= _CODE_POINT_BITS
        placed_chars |= chars[bounds[first] : bounds[last]]
        hashes[first:last] = np.add.reduceat(
            splitmix64(placed_chars), bounds[first:last] - bounds[first]
        )
    return hashes


def to_arrow_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A flat array and its bounds as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_arrow_lists(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column of lists of numbers, without nulls, as a flat array and its bounds."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def _sort_lists_in_place(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sort each list in place, and mark the bounds of its runs of equal values."""
    for first, last in pairwise(bounds.tolist()):
        values[first:last].sort()
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    is_edge[bounds] = True
    return is_edge
