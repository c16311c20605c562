"""Brute-force reference implementation of periodic run detection that checks every period at every position."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def find_all_runs(
    words: Sequence, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each run, sorted by start and then period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = word_ids[period:] == word_ids[:-period]
        starts, ends = (
            np.flatnonzero(np.diff(matches, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        lengths = ends - starts + period
        is_run = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist(), strict=True):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def build_expected_report_row(doc_id: int | None, words: Sequence[str]) -> tuple:
    """Build the expected repetition report row for a document."""
    runs = find_all_runs(words)
    duplicate_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    deduplicated_text = " ".join(
        word for pos, word in enumerate(words) if pos not in duplicate_positions
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, deduplicated_text)
        ),
    )
