"""Tokenize batches of texts into 64-bit hashes of words and word n-grams."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from landbase.llm.arrays import (
    sizes_to_offsets,
    hash_segments,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from landbase.llm.stretches import RaggedArray, tokenize_in_chunks

# Returns a mask of the code points that are word characters. Must be false for spaces and line feeds.
CharacterPredicate = Callable[[np.ndarray], np.ndarray]

_WORD_SEPARATOR = re.compile("[ \n]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASHES_PER_BATCH = 1 << 16


def is_not_space(chars: np.ndarray) -> np.ndarray:
    """Return a mask that excludes the space and the ASCII control characters from tab to carriage return."""
    return (chars != 0x20) & ((chars < 0x09) | (chars > 0x0D))


def is_alphanumeric(chars: np.ndarray) -> np.ndarray:
    """Return a mask of the letters and digits, in any script."""
    lowercased = chars | 0x20
    mask = ((lowercased >= ord("a")) & (lowercased <= ord("z"))) | (
        (chars >= ord("0")) & (chars <= ord("9"))
    )
    non_ascii = np.flatnonzero(chars > 0x7F)
    mask[non_ascii] = np.strings.isalnum(chars[non_ascii].view("U1"))
    return mask


@dataclass(frozen=True)
class WordHashes:
    """Word hashes for a batch of texts, without positions. Even very long texts need little extra memory."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_char: CharacterPredicate = is_not_space
    ) -> WordHashes:
        """Tokenize non-null texts into maximal runs of characters that satisfy ``is_word_char``."""

        def hash_words(strings: list[str]) -> RaggedArray:
            words = Words.of_strings(strings, is_word_char)
            return words.hashes, words.bounds

        return cls(*tokenize_in_chunks(texts.to_pylist(), _WORD_SEPARATOR, hash_words))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def ngram_hashes(self, n: int) -> RaggedArray:
        """Return the hash of every word n-gram within a text, and the offsets of each text's n-grams."""
        counts = self.counts
        n_windows = max(len(self.hashes) - n + 1, 0)
        hashes = np.full(n_windows, n, np.uint64)
        is_valid_start = np.ones(len(self.hashes), bool)
        for offset in range(n):
            hashes *= _HASH_MULTIPLIER
            hashes += self.hashes[offset : offset + n_windows]
        for n_remaining in range(1, n):
            is_valid_start[self.bounds[1:][counts >= n_remaining] - n_remaining] = False
        for start in range(0, n_windows, _HASHES_PER_BATCH):
            hashes[start : start + _HASHES_PER_BATCH] = splitmix64(
                hashes[start : start + _HASHES_PER_BATCH]
            )
        return hashes[is_valid_start[:n_windows]], sizes_to_offsets(
            np.maximum(counts - n + 1, 0)
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, first word index and text index of every word n-gram within a text."""
        hashes, offsets = self.ngram_hashes(n)
        return (
            hashes,
            concat_ranges(self.bounds[:-1], np.diff(offsets)),
            parent_indices(offsets),
        )


@dataclass(frozen=True)
class Words(WordHashes):
    """Word hashes with their positions in ``chars``, the concatenated code points of all the texts."""

    chars: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_char: CharacterPredicate = is_not_space
    ) -> Words:
        """Tokenize non-null texts into maximal runs of characters that satisfy ``is_word_char``."""
        return cls.of_strings(texts.to_pylist(), is_word_char)

    @classmethod
    def of_strings(cls, strings: list[str], is_word_char: CharacterPredicate) -> Words:
        """Tokenize a list of Python strings, as in ``of``."""
        chars = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
        text_bounds = sizes_to_offsets(
            np.array([len(text) + 1 for text in strings], np.int64)
        )
        word_mask = is_word_char(chars)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        )
        hashes = hash_segments(chars[word_mask], sizes_to_offsets(ends - starts))
        return cls(
            hashes,
            np.searchsorted(starts, text_bounds),
            chars,
            text_bounds,
            starts,
            ends,
        )
