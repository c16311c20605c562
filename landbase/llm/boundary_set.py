"""A Roaring-style compressed set of offsets supporting rank and select queries.

Based on Lemire, Ssi-Yan-Kai and Kaser, "Consistently faster and smaller compressed bitmaps with Roaring", 2016.
Offsets that differ only in their low 16 bits share a container, which uses the smallest of three encodings. Line
starts typically use array containers, word starts bitmap containers, and character starts run containers.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from landbase.llm.arrays import sizes_to_offsets

CHUNK_SIZE = 1 << 16


class ArrayContainer:
    """Stores members as a sorted array."""

    def __init__(self, is_member: np.ndarray) -> None:
        self._members = np.flatnonzero(is_member).astype(np.uint16)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._members[ranks]


class BitmapContainer:
    """Stores members as a bitmap with one bit per offset."""

    def __init__(self, is_member: np.ndarray) -> None:
        self._bytes = np.packbits(
            np.pad(is_member, (0, CHUNK_SIZE - len(is_member))), bitorder="little"
        )

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        byte, bit = np.divmod(offsets, 8)
        return self._before_each_byte()[byte] + np.bitwise_count(
            self._bytes[byte] & ((1 << bit) - 1)
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte, local_ranks = _locate_ranks(self._before_each_byte(), ranks)
        bits = np.unpackbits(self._bytes[byte, None], axis=1, bitorder="little")
        return 8 * byte + (bits.cumsum(axis=1) > local_ranks[:, None]).argmax(axis=1)

    def _before_each_byte(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._bytes))


class RunContainer:
    """Stores the first and last member of each run of consecutive members."""

    def __init__(self, is_member: np.ndarray) -> None:
        transitions = np.flatnonzero(np.diff(is_member, prepend=False, append=False))
        self._firsts = transitions[::2].astype(np.uint16)
        self._lasts = (transitions[1::2] - 1).astype(np.uint16)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run = np.maximum(np.searchsorted(self._firsts, offsets) - 1, 0)
        return sizes_to_offsets(self._sizes())[run] + np.clip(
            offsets - self._firsts[run], 0, self._sizes()[run]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run, local_ranks = _locate_ranks(sizes_to_offsets(self._sizes()), ranks)
        return self._firsts[run] + local_ranks

    def _sizes(self) -> np.ndarray:
        return self._lasts.astype(np.int64) - self._firsts + 1


class BoundarySet:
    """A set of offsets built from a boolean mask in chunks of ``CHUNK_SIZE``, so the full mask is never in memory."""

    def __init__(self, chunks: Iterable[np.ndarray]) -> None:
        self.containers = []
        base_offsets = []
        cardinalities = []
        for chunk_index, is_member in enumerate(chunks):
            if n_members := np.count_nonzero(is_member):
                n_runs = np.count_nonzero(is_member[1:] > is_member[:-1]) + int(
                    is_member[0]
                )
                n_bytes = {
                    ArrayContainer: 2 * n_members,
                    RunContainer: 4 * n_runs,
                    BitmapContainer: CHUNK_SIZE // 8,
                }
                self.containers.append(min(n_bytes, key=n_bytes.get)(is_member))
                base_offsets.append(chunk_index * CHUNK_SIZE)
                cardinalities.append(n_members)
        self._origins = np.array(base_offsets, np.int64)
        self._cumulative = sizes_to_offsets(np.array(cardinalities, np.int64))

    def __len__(self) -> int:
        return int(self._cumulative[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        ranks = np.zeros(len(offsets), np.int64)
        container_ids = np.searchsorted(self._origins, offsets, side="right") - 1
        for container_id in np.unique(container_ids[container_ids >= 0]).tolist():
            mask = container_ids == container_id
            local_offsets = offsets[mask] - self._origins[container_id]
            in_range_ranks = self._cumulative[container_id] + self.containers[
                container_id
            ].rank(local_offsets % CHUNK_SIZE)
            ranks[mask] = np.where(
                local_offsets < CHUNK_SIZE,
                in_range_ranks,
                self._cumulative[container_id + 1],
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank by locating its container and selecting within it."""
        container_ids, local_ranks = _locate_ranks(self._cumulative, ranks)
        offsets = self._origins[container_ids]
        for container_id in np.unique(container_ids).tolist():
            mask = container_ids == container_id
            offsets[mask] += self.containers[container_id].select(local_ranks[mask])
        return offsets


def _locate_ranks(
    cumulative_counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the bucket containing each rank, and the rank within that bucket."""
    buckets = np.searchsorted(cumulative_counts, ranks, side="right") - 1
    return buckets, ranks - cumulative_counts[buckets]
