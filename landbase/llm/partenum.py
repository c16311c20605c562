"""Shingle sets and their PartEnum signatures.

Based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006. Similar sets have similar
sizes, and within a size band they differ in at most k shingles. Shingles are hash-partitioned into groups,
and each group into a few parts. A signature is a hash of a set's shingles in one group, excluding one
combination of parts. With enough groups, the pigeonhole principle guarantees a group with so few
differences that all of them can be excluded, so the two sets share a signature.

We use 25% more groups than this guarantee requires, so similar sets share several signatures. Each
set can therefore skip its ``spare`` worst signatures, provided all sets rank signatures the same way.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landbase.llm.arrays import (
    sizes_to_offsets,
    deduplicate_lists,
    concat_ranges,
    splitmix64,
)
from landbase.llm.words import WordHashes

ENTRY_DTYPE = np.dtype(
    [("signature", "<i8"), ("set_key", "<i8"), ("spare", "<i4"), ("band", "i1")]
)

_HEADROOM_FACTOR = 1.25


@dataclass(frozen=True)
class ShingleSets:
    """The distinct word shingles of each text in a batch, as sorted 64-bit hashes."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> ShingleSets:
        """Build the ``n_words``-word shingle set of each text, after ASCII lowercasing.

        A text with fewer than ``n_words`` words yields a single shingle, and one with no words yields none.
        """
        words = WordHashes.of(pc.ascii_lower(texts))
        shingles, offsets = words.ngram_hashes(n_words)
        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < n_words))
        lengths = words.counts[short_rows]
        positional_hashes = words.hashes[
            concat_ranges(words.bounds[short_rows], lengths)
        ] + splitmix64(concat_ranges(0, lengths))
        short_text_hashes = np.add.reduceat(
            splitmix64(positional_hashes), sizes_to_offsets(lengths)[:-1]
        )
        shingles = np.insert(shingles, offsets[short_rows], short_text_hashes)
        return cls(
            *deduplicate_lists(
                shingles,
                sizes_to_offsets(np.maximum(np.diff(offsets), words.counts > 0)),
            )
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> tuple[list[bytes], np.ndarray]:
        """Return each set's 128-bit digest, and its first 64 bits as an integer key that is cheap to shuffle."""
        spans = pairwise(self.bounds.tolist())
        digests = [
            hashlib.blake2b(self.shingles[start:end], digest_size=16).digest()
            for start, end in spans
        ]
        return digests, np.frombuffer(b"".join(digests), "<i8")[::2]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    Each shingle group has ``n_parts`` parts, and a signature excludes ``n_left_out`` of them.
    These two settings trade signature count against selectivity and never affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_parts: int = 3
    n_left_out: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )
        if not 0 <= self.n_left_out < self.n_parts:
            raise ValueError("A signature must keep at least one part of its group")

    def holds(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of these sizes meet the Jaccard threshold, given their intersection sizes."""
        return 100 * overlap >= self.min_percent * (size + other_sizes - overlap)

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return an ``ENTRY_DTYPE`` record for each signature of each distinct set.

        Band b covers the set sizes with bit length b. A pair is compared in the band of its smaller set, so
        each set emits signatures for its own band and for every lower band that could contain a match.
        """
        keys, rows = np.unique(sets.fingerprints()[1], return_index=True)
        sizes = sets.sizes[rows]
        own_band = np.frexp(sizes)[1]
        lowest_band = np.frexp(-(-sizes * self.min_percent // 100))[1]
        entries = [np.empty(0, ENTRY_DTYPE)]
        for band in range(1, own_band.max(initial=0) + 1):
            in_band = (lowest_band <= band) & (band <= own_band)
            if in_band.any():
                entries.append(self._sign(sets, rows[in_band], keys[in_band], band))
        return np.concatenate(entries)

    def signatures_per_shingle(self) -> float:
        """Return a high estimate of the signatures per shingle, for sizing the shuffle."""
        n_groups = (
            _HEADROOM_FACTOR
            * (100 - self.min_percent)
            / self.min_percent
            / (self.n_left_out + 1)
        )
        n_bands = 1 + math.log2(100 / self.min_percent)
        return 1.5 * n_bands * n_groups * math.comb(self.n_parts, self.n_left_out)

    def _sign(
        self, sets: ShingleSets, rows: np.ndarray, keys: np.ndarray, band: int
    ) -> np.ndarray:
        sizes = sets.sizes[rows]
        band_max_size = np.int64(2**band - 1)
        max_differences = self._max_differences(band_max_size, band_max_size)
        n_groups = (
            math.ceil(_HEADROOM_FACTOR * (max_differences + 1) / (self.n_left_out + 1))
            + 1
        )
        n_buckets = n_groups * self.n_parts

        shingles = sets.shingles[concat_ranges(sets.bounds[rows], sizes)]
        bucket_ids = np.repeat(np.arange(len(rows)) * n_buckets, sizes) + (
            shingles % np.uint64(n_buckets)
        ).view(np.int64)
        hash_sums = np.zeros(len(rows) * n_buckets, np.uint64)
        np.add.at(hash_sums, bucket_ids, shingles)
        hash_sums = self._enumerated(hash_sums).reshape(len(rows), -1)
        shingle_counts = self._enumerated(
            np.bincount(bucket_ids, minlength=len(rows) * n_buckets)
        ).reshape(len(rows), -1)
        positions = np.arange(hash_sums.shape[1])
        hash_sums += splitmix64(positions << 8 | band)

        # Smaller sets in the band allow fewer differences, so they need only the signatures with the most shingles.
        n_spare = len(positions) - 1 - self._max_spoilt(max_differences, n_groups)
        n_needed = (
            self._max_spoilt(self._max_differences(sizes, band_max_size), n_groups)
            + 1
            + n_spare
        )
        ranks = positions - (shingle_counts << 32)
        cutoff_rank = np.sort(ranks, axis=1)[np.arange(len(rows)), n_needed - 1]

        entries = np.empty(n_needed.sum(), ENTRY_DTYPE)
        entries["signature"] = splitmix64(
            hash_sums[ranks <= cutoff_rank[:, None]]
        ).view(np.int64)
        entries["set_key"], entries["spare"], entries["band"] = (
            np.repeat(keys, n_needed),
            n_spare,
            band,
        )
        return entries

    def _enumerated(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the bucket values over each combination of included parts, for every group."""
        parts = bucket_values.reshape(-1, self.n_parts).T
        return np.column_stack(
            [
                sum(included)
                for included in combinations(parts, self.n_parts - self.n_left_out)
            ]
        )

    def _max_differences(self, sizes: np.ndarray, band_max_size: int) -> np.ndarray:
        """Return the maximum symmetric difference size between each set and any match compared in this band."""
        max_match_size = np.where(
            sizes <= band_max_size, sizes * 100 // self.min_percent, band_max_size
        )
        return (
            (sizes + max_match_size)
            * (100 - self.min_percent)
            // (100 + self.min_percent)
        )

    def _max_spoilt(self, n_differences: np.ndarray, n_groups: int) -> np.ndarray:
        """Return how many signatures the differences change in the worst case, an even spread across groups."""
        n_unchanged = [
            math.comb(self.n_parts - n, self.n_left_out - n)
            for n in range(self.n_left_out + 1)
        ]
        n_changed = n_unchanged[0] - np.array([*n_unchanged, 0])
        n_per_group, remainder = np.divmod(n_differences, n_groups)
        return (
            remainder * n_changed[n_per_group + 1]
            + (n_groups - remainder) * n_changed[n_per_group]
        )
