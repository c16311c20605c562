"""Tokenize very long texts in chunks to limit memory use.

Tokenization needs about 20 bytes of temporary arrays per character, while its output needs only a few. Long
texts are therefore split at boundaries that do not affect the result, and the per-chunk outputs are concatenated.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise
from typing import AnyStr

import numpy as np

from landbase.llm.arrays import sizes_to_offsets, chunk_by_budget

STRETCH_LENGTH = 1 << 20

RaggedArray = tuple[np.ndarray, np.ndarray]


def tokenize_in_chunks(
    texts: list[AnyStr],
    split_pattern: re.Pattern[AnyStr],
    tokenize: Callable[[list[AnyStr]], RaggedArray],
) -> RaggedArray:
    """Return flat values and per-text offsets from ``tokenize``, splitting only where ``split_pattern`` matches begin."""
    if sum(map(len, texts)) <= STRETCH_LENGTH:
        return tokenize(texts)
    spans = np.array(
        [
            (text_index, *span)
            for text_index, text in enumerate(texts)
            for span in pairwise(_find_split_points(text, split_pattern))
        ]
    )
    value_chunks = []
    sizes = np.zeros(len(texts), np.int64)
    for batch_start, batch_end in chunk_by_budget(
        spans[:, 2] - spans[:, 1], STRETCH_LENGTH
    ):
        values, offsets = tokenize(
            [
                texts[text_index][start:stop]
                for text_index, start, stop in spans[batch_start:batch_end].tolist()
            ]
        )
        value_chunks.append(values)
        np.add.at(sizes, spans[batch_start:batch_end, 0], np.diff(offsets))
    return np.concatenate(value_chunks), sizes_to_offsets(sizes)


def _find_split_points(text: AnyStr, split_pattern: re.Pattern[AnyStr]) -> list[int]:
    split_points = [0]
    while match := split_pattern.search(text, split_points[-1] + STRETCH_LENGTH):
        split_points.append(match.start())
    return [*split_points, len(text)]
