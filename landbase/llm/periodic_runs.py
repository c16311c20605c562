"""Detect and collapse periodic repetition in text with an online sparse diagonal DP.

Comparing a text with itself gives a matrix with one diagonal per lag, and a run of period q is a long
contiguous match on diagonal q. The words are scanned once. Each word's earlier occurrences extend the
matches at their lags; any other active match has just ended, and is emitted immediately if long enough.

Two exact optimisations keep the work near linear, even if all words are equal. Only spans made of repeated
n-grams are scanned, since every run lies within one. And for large lags, only occurrences preceded by
the same words are looked up, since a large lag requires a long match.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from landbase.functions.columns import named
from landbase.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    split_batches_by_bytes,
    splitmix64,
)
from landbase.llm.frames import SANITIZED_TEXT, unpack_row, pack_row
from landbase.llm.utf8 import to_utf8_buffer
from landbase.llm.words import is_not_space

_MAX_NEAR_LAG = 64


class Run(NamedTuple):
    """A span of ``length`` words from word index ``start`` that repeats every ``period`` words."""

    start: int
    length: int
    period: int


_RESULT_TYPE = pa.struct(
    {
        "runs": pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64()))),
        "collapsed": pa.string(),
    }
)


@dataclass(frozen=True)
class RepetitionConfig:
    """Run thresholds: a run must span at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_words < 3 or self.min_repeats < 3:
            raise ValueError("A run has at least three words and three repeats")

    @property
    def least_match(self) -> int:
        """A lower bound on the number of consecutive matching words on a run's diagonal."""
        return self.min_words * (self.min_repeats - 1) // self.min_repeats


def find_periodic_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Add the periodic ``runs`` in ``text``, and a ``collapsed`` text that keeps only the first period of each.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, ``length`` and smallest
    ``period``, and is maximal: no adjacent word extends it. Runs may overlap and nest, and are sorted by
    start, then period. Collapsing drops every word that lies beyond the first period of any run, along with
    its preceding whitespace. Everything else is preserved, so a text without runs is unchanged.

    A null or empty text has no runs and collapses to an empty string. Long texts are searched in full, for
    periods of any length. Rows are processed independently, so duplicates get the same result and empty input
    gives empty output. Only ``text`` is read; existing columns named like an output column are overwritten.
    """

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_find_runs_batch(batch["text"], config) for batch in batches]
        )

    texts = docs.select(pack_row(), *named(text=SANITIZED_TEXT))
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    with_runs = texts.withColumn("found", find_runs_udf.asNondeterministic()("text"))
    return unpack_row(
        with_runs, runs="found.runs", collapsed="coalesce(found.collapsed, text)"
    )


def scan_runs(word_ids: np.ndarray, config: RepetitionConfig) -> Iterator[Run]:
    """Yield each run in a sequence of word ids as soon as the word following it has been read."""
    active_matches: dict[int, int] = {}
    for position, occurrences in enumerate(
        _find_earlier_occurrences(word_ids, len(word_ids) // config.min_repeats)
    ):
        extended_matches = {
            lag: active_matches.pop(lag, n_matched_before) + 1
            for lag, n_matched_before in occurrences
        }
        if active_matches and max(active_matches.values()) >= config.least_match:
            yield from _filter_qualifying_runs(active_matches, position, config)
        active_matches = extended_matches
    yield from _filter_qualifying_runs(active_matches, len(word_ids), config)


def _filter_qualifying_runs(
    ended_matches: dict[int, int], end: int, config: RepetitionConfig
) -> Iterator[Run]:
    """Return the ended matches that meet the run thresholds.

    A run also matches at multiples of its period over the same span, so only the smallest lag is kept.
    """
    period_by_length: dict[int, int] = {}
    for lag, n_matched in sorted(ended_matches.items()):
        if lag + n_matched >= max(config.min_words, config.min_repeats * lag):
            period_by_length.setdefault(lag + n_matched, lag)
    return (
        Run(end - length, length, period) for length, period in period_by_length.items()
    )


def _find_earlier_occurrences(
    word_ids: np.ndarray, max_lag: int
) -> Iterator[list[tuple[int, int]]]:
    """For each word, yield its earlier occurrences as pairs of lag and number of preceding words known to match."""
    recent_positions: dict[int, deque[int]] = defaultdict(deque)
    max_near_lag = min(max_lag, _MAX_NEAR_LAG)
    far_occurrences = _find_far_occurrences(word_ids, max_lag)
    for position, word_id in enumerate(memoryview(word_ids)):
        seen_positions = recent_positions[word_id]
        while seen_positions and position - seen_positions[0] > max_near_lag:
            seen_positions.popleft()
        occurrences = [(position - earlier, 0) for earlier in seen_positions]
        for width, lags in far_occurrences:
            if lags[position]:
                occurrences.append((lags[position], width - 1))
        yield occurrences
        seen_positions.append(position)


def _find_far_occurrences(
    word_ids: np.ndarray, max_lag: int
) -> list[tuple[int, memoryview]]:
    """For each power-of-two ``width``, return the lag to the previous occurrence of the n-gram ending at each word.

    Only lags in ``(width / 2, width]`` are recorded. A run with a period in that range matches on more than
    ``width`` words. Each of its n-grams contains a full period, which cannot equal a rotation of itself, so the
    n-gram's nearest occurrence is the one on that diagonal.
    """
    bands = []
    for width, ngram_hashes in _hash_ngrams(word_ids, 2 * max_lag - 1):
        if width > _MAX_NEAR_LAG:
            earlier, later = _find_consecutive_occurrences(ngram_hashes)
            in_band = (later - earlier > width // 2) & (later - earlier <= width)
            if in_band.any():
                lags = np.zeros(len(word_ids), np.int32)
                lags[later[in_band] + width - 1] = (later - earlier)[in_band]
                bands.append((width, memoryview(lags)))
    return bands


def _hash_ngrams(
    word_ids: np.ndarray, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width 1, 2, 4, ... with the hashes of all n-grams of that width, indexed by start position."""
    width, ngram_hashes = 1, splitmix64(word_ids)
    while width <= max_width:
        yield width, ngram_hashes
        width, ngram_hashes = 2 * width, splitmix64(
            ngram_hashes[:-width] * np.uint64(3) + ngram_hashes[width:]
        )


def _find_consecutive_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earlier and later index of each pair of consecutive occurrences of a value."""
    order = np.argsort(values, kind="stable")
    pair_starts = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    return order[pair_starts], order[pair_starts + 1]


def _find_repeated_spans(
    word_ids: np.ndarray, word_offsets: np.ndarray, config: RepetitionConfig
) -> Iterator[list[int]]:
    """Yield ``[text index, start, end]`` for each word span made of n-grams that repeat within their text."""
    text_indices = parent_indices(word_offsets)
    width, ngram_hashes = deque(
        _hash_ngrams(text_indices << 32 | word_ids, config.least_match), maxlen=1
    ).pop()
    ngram_ids = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    repeat_positions = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_boundary = (np.diff(repeat_positions) > width) | (
        np.diff(text_indices[repeat_positions]) > 0
    )
    for span in np.split(repeat_positions, np.flatnonzero(is_boundary) + 1):
        if len(span) and span[-1] + width - span[0] >= config.min_words:
            yield [int(text_indices[span[0]]), int(span[0]), int(span[-1]) + width]


def _find_runs_batch(texts: pa.Array, config: RepetitionConfig) -> pa.Array:
    """Return the runs and collapsed form of each text. The collapsed form is null if the text has no runs."""
    data, byte_offsets = to_utf8_buffer(texts)
    word_ids, word_ends = _encode_words(data, byte_offsets)
    word_offsets = np.searchsorted(word_ends, byte_offsets, side="right")
    runs_by_row: dict[int, list[Run]] = defaultdict(list)
    for row, start, end in _find_repeated_spans(word_ids, word_offsets, config):
        for run in scan_runs(word_ids[start:end], config):
            runs_by_row[row].append(
                run._replace(start=run.start + start - int(word_offsets[row]))
            )

    results = [([], None)] * len(texts)
    for row, runs in runs_by_row.items():
        relative_ends = (
            word_ends[word_offsets[row] : word_offsets[row + 1]] - byte_offsets[row]
        )
        collapsed = _collapse_runs(
            data[byte_offsets[row] : byte_offsets[row + 1]], relative_ends, runs
        )
        results[row] = (
            sorted(runs, key=lambda run: (run.start, run.period)),
            collapsed,
        )
    return pa.array(results, _RESULT_TYPE)


def _encode_words(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words, and return the id and end byte offset of each."""
    in_word = is_not_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(data[in_word]),
    ]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)
        .dictionary_encode()
        .indices.to_numpy(),
        ends,
    )


def _collapse_runs(data: np.ndarray, word_ends: np.ndarray, runs: list[Run]) -> str:
    keep_mask = np.ones(len(data), bool)
    for start, length, period in runs:
        keep_mask[word_ends[start + period - 1] : word_ends[start + length - 1]] = False
    return data[keep_mask].tobytes().decode()
