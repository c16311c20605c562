"""Licence detection using the Dice coefficient of word bigrams.

A passage with p bigrams, c of them shared with a template of t bigrams, has a coefficient of 2c / (p + t).
Shared bigrams are counted as a multiset intersection. To reach a threshold d, both p and c must be at least
t * d / (2 - d), and p at most t * (2 - d) / d. These size bounds prune nearly all templates for a
text up front, and leave only a few passages to score for the rest. The scan needs no shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import pairwise, repeat, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from landbase.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    find_in_sorted,
    split_batches_by_bytes,
    concat_ranges,
    find_run_offsets,
    count_values_per_list,
)
from landbase.llm.frames import SANITIZED_TEXT
from landbase.llm.licence_templates import COMMON_TEMPLATES, LicenceTemplate
from landbase.llm.words import Words, is_alphanumeric

# Maps word variants to a canonical form. Applied to both templates and texts.
_WORD_NORMALIZATIONS = {
    "licence": "license",
    "licences": "licenses",
    "sublicence": "sublicense",
    "https": "http",
    "a": "the",
    **dict.fromkeys(
        ("licenced", "released", "distributed", "published", "available"), "licensed"
    ),
}
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "licence": pa.string(),
            "category": pa.string(),
            "dice": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)
_ROUNDING_TOLERANCE = 1e-9


def find_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = COMMON_TEMPLATES,
    min_dice: float = 0.87,
) -> DataFrame:
    """Add a ``licences`` column with the passages of ``text`` that match a template, ordered by position.

    Each match has the ``licence``, its ``category``, the ``dice`` coefficient, and its ``start`` and exclusive
    ``end`` in code points. Any contiguous run of words can be a passage. Case, punctuation, comment markers and
    line breaks are ignored. Overlaps are resolved in favour of the passage with the highest count of shared
    minus unshared bigrams. Ties go to the earlier passage, then the shorter one, then the first template.

    Null or empty texts have no matches, and very long texts are scanned in full. Rows are scanned independently,
    so duplicate rows get the same result and empty input gives empty output. An existing ``licences`` column is
    replaced.
    """
    template_index = TemplateIndex(templates, min_dice)

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
        return pa.array(
            [
                matches
                for batch in batches
                for matches in template_index.matches(batch["text"])
            ],
            _MATCHES_TYPE,
        )

    # Mark the UDF nondeterministic, or a filter on the result would scan every text a second time.
    return docs.withColumn(
        "licences", scan_udf.asNondeterministic()(expr(SANITIZED_TEXT))
    )


class TemplateIndex:
    """Inverted index from each bigram to the templates that contain it and its count in each."""

    def __init__(self, templates: Sequence[LicenceTemplate], min_dice: float) -> None:
        if not 0 < min_dice <= 1:
            raise ValueError("The Dice threshold must be above 0 and at most 1")
        self._names = [
            {"licence": template.licence, "category": template.category}
            for template in templates
        ]
        self._min_dice = min_dice
        variant_hashes, canonical_hashes = (
            Words.of(pa.array(list(words))).hashes
            for words in (_WORD_NORMALIZATIONS, _WORD_NORMALIZATIONS.values())
        )
        self._variants = np.sort(variant_hashes)
        self._standards = canonical_hashes[np.argsort(variant_hashes)]

        words = self._normalised(
            pa.array([template.text for template in templates], pa.string())
        )
        self._sizes = words.counts - 1
        if (self._sizes < 1).any():
            raise ValueError("A template needs at least two words")
        self._least = np.ceil(
            self._sizes * min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
        ).astype(np.int64)
        self._most = np.floor(
            self._sizes * (2 - min_dice) / min_dice + _ROUNDING_TOLERANCE
        ).astype(np.int64)

        bigrams, counts, offsets = count_values_per_list(
            words.ngrams(2)[0], sizes_to_offsets(self._sizes)
        )
        self._own = [
            (bigrams[start:end], counts[start:end]) for start, end in pairwise(offsets)
        ]
        required_bigrams, _, template_ids = self._normalised(
            pa.array([t.naming for t in templates], pa.string())
        ).ngrams(2)
        self._is_naming = [
            np.isin(template_bigrams, required_bigrams[template_ids == i])
            for i, (template_bigrams, _) in enumerate(self._own)
        ]
        order = np.argsort(bigrams)
        self._bounds = find_run_offsets(bigrams[order])
        self._bigrams = bigrams[order[self._bounds[:-1]]]
        self._users = parent_indices(offsets)[order]
        self._counts = counts[order]

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Return the non-overlapping licence matches for each text."""
        words = self._normalised(texts)
        bigrams, word_positions, text_ids = words.ngrams(2)
        hits, bigram_ids = find_in_sorted(self._bigrams, bigrams)
        matches_by_text: list[list[dict]] = [[] for _ in range(len(texts))]
        is_matched = np.zeros(len(words.hashes), bool)
        for lo, hi in pairwise(find_run_offsets(text_ids[hits]).tolist()):
            text_hits, text_id = hits[lo:hi], text_ids[hits[lo]]
            passages_by_start = [
                takewhile(lambda passage: not is_matched[passage[1]], passages)
                for template_id in self._candidates(bigram_ids[lo:hi])
                for passages in self._passages(
                    template_id, bigrams[text_hits], word_positions[text_hits]
                )
            ]
            for _, first_word, last_word, template_id, dice in heapq.merge(
                *passages_by_start
            ):
                if not is_matched[first_word : last_word + 1].any():
                    is_matched[first_word : last_word + 1] = True
                    start, end = (
                        np.array([words.starts[first_word], words.ends[last_word]])
                        - words.text_bounds[text_id]
                    )
                    matches_by_text[text_id].append(
                        {
                            **self._names[template_id],
                            "dice": dice,
                            "start": start,
                            "end": end,
                        }
                    )
            matches_by_text[text_id].sort(key=lambda match: match["start"])
        return matches_by_text

    def _normalised(self, texts: pa.Array) -> Words:
        words = Words.of(pc.utf8_lower(texts), is_alphanumeric)
        hashes = words.hashes.copy()
        hits, variant_ids = find_in_sorted(self._variants, hashes)
        hashes[hits] = self._standards[variant_ids]
        return replace(words, hashes=hashes)

    def _candidates(self, bigram_ids: np.ndarray) -> list[int]:
        """Return the templates that share enough bigrams with the whole text for a passage to possibly match."""
        distinct_ids, counts = np.unique(bigram_ids, return_counts=True)
        n_postings = self._bounds[distinct_ids + 1] - self._bounds[distinct_ids]
        postings = concat_ranges(self._bounds[distinct_ids], n_postings)
        n_shared = np.minimum(self._counts[postings], np.repeat(counts, n_postings))
        return np.flatnonzero(
            np.bincount(self._users[postings], n_shared, len(self._sizes))
            >= self._least
        ).tolist()

    def _passages(
        self, template_id: int, bigrams: np.ndarray, positions: np.ndarray
    ) -> Iterator[Iterator[tuple]]:
        """Yield an iterator of matching passages, best first, for each start position that has any.

        A passage is a tuple of rank, first word, last word, template index and Dice coefficient. Starting or
        ending on a bigram that is not in the template can only lower the score, so such passages are skipped.
        """
        template_bigrams, template_counts = self._own[template_id]
        hits, bigram_ids = find_in_sorted(template_bigrams, bigrams)
        positions = positions[hits]
        hit_indices = np.arange(len(hits))
        # If the template has a bigram k times, a hit is shared unless the passage includes its k-th previous occurrence.
        order = np.argsort(bigram_ids, kind="stable")
        lag_indices = hit_indices - template_counts[bigram_ids[order]]
        lagged_hits = order[np.maximum(lag_indices, 0)]
        kth_previous_hit = np.empty(len(hits), np.int64)
        kth_previous_hit[order] = np.where(
            (lag_indices >= 0) & (bigram_ids[lagged_hits] == bigram_ids[order]),
            lagged_hits,
            -1,
        )

        is_required = self._is_naming[template_id][bigram_ids]
        n_required = template_counts[self._is_naming[template_id]].sum()
        window_ends = np.searchsorted(positions, positions + self._most[template_id])
        for start in np.flatnonzero(
            window_ends - hit_indices >= self._least[template_id]
        ).tolist():
            is_shared = kth_previous_hit[start : window_ends[start]] < start
            n_shared = np.cumsum(is_shared)
            has_all_required = (
                np.cumsum(is_shared & is_required[start : window_ends[start]])
                == n_required
            )
            combined_sizes = (
                positions[start : window_ends[start]]
                - positions[start]
                + 1
                + self._sizes[template_id]
            )
            ends = np.flatnonzero(
                has_all_required
                & (
                    2 * n_shared
                    >= self._min_dice * combined_sizes - _ROUNDING_TOLERANCE
                )
            )
            if len(ends):
                rank = combined_sizes - 3 * n_shared
                ends = ends[rank[ends].argsort(kind="stable")]
                dice = 2 * n_shared[ends] / combined_sizes[ends]
                yield zip(
                    rank[ends],
                    repeat(positions[start]),
                    positions[start + ends] + 1,
                    repeat(template_id),
                    dice,
                )
