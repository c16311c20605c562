"""Block-max WAND for BM25 within one shard.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011. Each query keeps a
threshold, the k-th best score so far. A document is a pivot only if the upper bounds of its terms sum to at least
the threshold, checked first with list-level maxima and then with the stored block maxima. Term frequencies are
decoded and scored only for pivots, regardless of posting list length.

Advancing one cursor at a time would be dominated by Python interpreter overhead, so upper bounds are accumulated
as arrays, for a few dozen queries at once. Each posting list adds its block maximum to the documents it contains.
Nearly all queries use the same few long lists, so those are scanned once per shard into a dense table of bounded
size. Short lists are scanned per query, and each query's pivots are selected while its postings are still in the
CPU cache. Pivots with the highest upper bounds are scored first, so thresholds rise early.

Scores are integer multiples of ``SCORE_UNIT``. Their sums are exact in any order, so a document has the
same score in every shard. Upper bounds are summed in float32, and the thresholds allow for the rounding error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from landbase.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    find_in_sorted,
    concat_ranges,
    find_run_offsets,
)
from landbase.llm.postings import LEVELS, Postings, to_binary_array, tf_saturation

SCORE_UNIT = 2.0**-24

# Lists containing at least this fraction of a shard's documents go in the dense table, up to its cell limit.
_LONG_LIST_SHARE = 1 / 16
_LONG_LIST_CELLS = 1 << 22

# Limits per query batch: the number of upper bounds held, and the number of posting lookups per iteration.
_BOUNDS_PER_BATCH = 1 << 19
_LOOKUPS_PER_BATCH = 1 << 20

# Relative error an upper bound may incur per term, and how many times each term is rounded before it is added.
_FLOAT32_EPSILON = 2.0**-23
_PRIOR_ROUNDING_STEPS = 4

_STOP_DTYPE = np.dtype([("document", np.int32), ("maximum", np.float32)])

# Yields, per query: its index, the offset of its first posting within the batch, and its postings' documents.
_TermIterator = Iterator[tuple[int, int, np.ndarray]]


class QueryTerms(NamedTuple):
    """Parallel arrays of each term's ``query`` index, term ``number`` and ``weight``, sorted by query."""

    query: np.ndarray
    number: np.ndarray
    weight: np.ndarray

    def at(self, indices: np.ndarray | slice) -> QueryTerms:
        """Return the terms at the given indices."""
        return QueryTerms(*(values[indices] for values in self))

    def where(self, mask: np.ndarray) -> QueryTerms:
        """Filter the terms by a boolean mask."""
        return self.at(np.flatnonzero(mask))


class TopK:
    """The running top-k documents for one query. Ties are broken by the smaller ``doc_id``."""

    def __init__(self, k: int) -> None:
        self.k, self.threshold = k, 1.0
        self.doc_ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge fully scored documents into the top k and update the threshold."""
        candidates = np.flatnonzero(scores >= self.threshold)
        if len(candidates):
            doc_ids = np.append(self.doc_ids, doc_ids[candidates])
            scores = np.append(self.scores, scores[candidates])
            top_indices = np.lexsort((doc_ids, -scores))[: self.k]
            self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
            if len(top_indices) == self.k:
                self.threshold = self.scores[-1]


class ShardSearch:
    """Searches one shard for queries over ``terms``, whose highest possible scores are ``max_scores``.

    ``n_decoded`` counts the postings whose term frequency has been decoded.
    """

    def __init__(
        self, postings: Postings, terms: np.ndarray, max_scores: np.ndarray
    ) -> None:
        self._postings, self.n_decoded = postings, 0
        sizes = postings.list_sizes
        documents = postings.documents
        matched_terms, list_ids = find_in_sorted(postings.terms, terms)
        self._list_of_term = np.full(len(terms), -1, np.int32)
        self._list_of_term[matched_terms] = list_ids
        self._peaks = np.zeros(len(sizes))
        self._peaks[list_ids] = max_scores[matched_terms] / SCORE_UNIT
        score_per_level = (np.ceil(self._peaks / LEVELS) + 1).astype(np.float32)

        self._starts = sizes_to_offsets(sizes)
        entries = np.empty(len(documents), _STOP_DTYPE)
        maxima = np.repeat(score_per_level, sizes)
        maxima *= postings.block_maxima[
            np.cumsum(postings.opens_block(), dtype=np.int32) - 1
        ]
        entries["document"], entries["maximum"] = documents, maxima
        self._list_maxima = np.maximum.reduceat(maxima, self._starts[:-1])
        self._stops = np.empty(len(sizes), object)
        self._stops[list_ids] = (
            to_binary_array(entries.view(np.uint64), self._starts)
            .take(list_ids)
            .to_numpy(zero_copy_only=False)
        )

        n_documents = len(postings.doc_ids)
        long_ids = list_ids[sizes[list_ids] >= _LONG_LIST_SHARE * n_documents]
        long_ids = long_ids[
            np.argsort(-sizes[long_ids])[: _LONG_LIST_CELLS // n_documents]
        ]
        self._long_number = np.full(len(sizes), -1, np.int32)
        self._long_number[long_ids] = np.arange(len(long_ids))
        self._long_maxima, self._skips = (
            np.zeros((len(long_ids), n_documents), dtype)
            for dtype in (np.float32, np.uint16)
        )
        for row, (start, end) in enumerate(
            zip(self._starts[long_ids], self._starts[long_ids + 1], strict=True)
        ):
            list_docs = documents[start:end].astype(np.intp)
            self._long_maxima[row][list_docs], self._skips[row][list_docs] = maxima[
                start:end
            ], np.arange(1, len(list_docs) + 1)

    def search(self, terms: QueryTerms, top_ks: Sequence[TopK]) -> None:
        """Update each query's top k from this shard. Term numbers index the constructor's ``terms``."""
        batch_size = _BOUNDS_PER_BATCH // sum(self._skips.shape) + 1
        bounds = np.empty(
            (min(batch_size, len(top_ks)), len(self._postings.doc_ids)), np.float32
        )
        for start in range(0, len(top_ks), batch_size):
            batch_top_ks = top_ks[start : start + batch_size]
            batch = terms.at(
                slice(*np.searchsorted(terms.query, [start, start + batch_size]))
            )
            batch = QueryTerms(
                batch.query - start,
                self._list_of_term.take(batch.number).astype(np.intp),
                batch.weight,
            )
            self._search_together(
                batch.where(batch.number >= 0),
                batch_top_ks,
                bounds[: len(batch_top_ks)],
            )

    def _search_together(
        self, terms: QueryTerms, top_ks: Sequence[TopK], bounds: np.ndarray
    ) -> None:
        """Search one query batch. Term numbers are posting list IDs, and pivots are flat indices into ``bounds``."""
        slack = (1 - _FLOAT32_EPSILON) ** (
            np.bincount(terms.query, minlength=len(top_ks)) + _PRIOR_ROUNDING_STEPS
        )
        thresholds = (slack * [top_k.threshold for top_k in top_ks]).astype(np.float32)
        can_qualify = (
            np.bincount(
                terms.query, terms.weight * self._list_maxima[terms.number], len(top_ks)
            )
            >= thresholds
        )
        is_active = can_qualify[terms.query]
        is_long = self._long_number[terms.number] >= 0
        long_terms = terms.where(is_active & is_long)
        short_terms = terms.where(is_active & ~is_long)
        short_terms = short_terms.at(
            np.lexsort(
                (
                    short_terms.weight != 1,
                    short_terms.query.astype(np.min_scalar_type(len(top_ks))),
                )
            )
        )
        weights = np.zeros((len(top_ks), len(self._long_maxima)), np.float32)
        weights[long_terms.query, self._long_number[long_terms.number]] = (
            long_terms.weight
        )
        np.matmul(weights, self._long_maxima, out=bounds)

        offsets = sizes_to_offsets(self._postings.list_sizes[short_terms.number])
        n_pivots = 2 * top_ks[0].k
        max_pivots = _LOOKUPS_PER_BATCH // (len(terms.query) + 1) + 1
        pending, accumulator = np.flatnonzero(can_qualify).tolist(), bounds
        while pending:
            scan = self._walk(short_terms, offsets, pending, accumulator)
            pivots, hits, pending = _select_top_pivots(
                scan, bounds, thresholds, min(n_pivots, max_pivots)
            )
            scores = self._from_long(long_terms, pivots) + self._from_short(
                short_terms, offsets, hits, pivots
            )
            queries, documents = np.divmod(pivots, bounds.shape[1])
            bounds[queries, documents], n_pivots, accumulator = 0, 8 * n_pivots, None
            qualifies = scores >= thresholds[queries]
            queries = queries[qualifies]
            doc_ids = self._postings.doc_ids[documents[qualifies]]
            scores = scores[qualifies]
            for start, end in pairwise(find_run_offsets(queries).tolist()):
                top_ks[queries[start]].offer(doc_ids[start:end], scores[start:end])
            thresholds = (slack * [top_k.threshold for top_k in top_ks]).astype(
                np.float32
            )
            pending = [
                query for query in pending if bounds[query].max() >= thresholds[query]
            ]

    def _walk(
        self,
        short_terms: QueryTerms,
        offsets: np.ndarray,
        queries: list[int],
        bounds: np.ndarray | None,
    ) -> _TermIterator:
        """Scan the short posting lists of ``queries``, adding their block maxima to ``bounds`` if it is given.

        ``offsets`` holds the index of each term's first posting. A query's repeated terms must come last.
        """
        query_offsets = np.searchsorted(
            short_terms.query, np.arange(queries[-1] + 2)
        ).tolist()
        n_repeated = np.bincount(
            short_terms.query[short_terms.weight != 1], minlength=len(query_offsets)
        ).tolist()
        weights = short_terms.weight.astype(np.float32)
        sizes = np.diff(offsets)
        for query in queries:
            start, end = query_offsets[query : query + 2]
            entries = np.frombuffer(
                bytearray().join(
                    self._stops.take(short_terms.number[start:end]).tolist()
                ),
                _STOP_DTYPE,
            )
            documents = entries["document"].astype(np.intp)
            if bounds is not None:
                maxima = entries["maximum"]
                repeat_start = end - n_repeated[query]
                maxima[offsets[repeat_start] - offsets[start] :] *= weights[
                    repeat_start:end
                ].repeat(sizes[repeat_start:end])
                np.add.at(bounds[query], documents, maxima)
            yield query, offsets[start], documents

    def _from_long(self, long_terms: QueryTerms, pivots: np.ndarray) -> np.ndarray:
        """Return each pivot's partial score from the long lists, locating its postings through the skip table."""
        n_documents = len(self._postings.doc_ids)
        queries, documents = np.divmod(pivots, n_documents)
        starts, ends = (
            np.searchsorted(long_terms.query, queries, side)
            for side in ("left", "right")
        )
        term_idx = concat_ranges(starts, ends - starts)
        pivot_idx = parent_indices(sizes_to_offsets(ends - starts))
        skips = self._skips.take(
            (self._long_number[long_terms.number] * n_documents)[term_idx]
            + documents[pivot_idx]
        )
        hits = np.flatnonzero(skips > 0)
        return self._scores(
            long_terms.at(term_idx[hits]), skips[hits] - 1, pivot_idx[hits], len(pivots)
        )

    def _from_short(
        self,
        short_terms: QueryTerms,
        offsets: np.ndarray,
        hits: np.ndarray,
        pivots: np.ndarray,
    ) -> np.ndarray:
        """Return each pivot's partial score from the short lists. ``hits`` indexes the postings that match a pivot."""
        term_idx = np.searchsorted(offsets, hits, side="right") - 1
        terms = short_terms.at(term_idx)
        positions = hits - offsets[term_idx]
        documents = self._postings.documents[self._starts[terms.number] + positions]
        flat_indices = terms.query * len(self._postings.doc_ids) + documents
        return self._scores(
            terms, positions, np.searchsorted(pivots, flat_indices), len(pivots)
        )

    def _scores(
        self,
        terms: QueryTerms,
        positions: np.ndarray,
        pivot_idx: np.ndarray,
        n_pivots: int,
    ) -> np.ndarray:
        """Decode and score the posting at the given position in each term's list, and sum the scores by pivot."""
        posting_idx = self._starts[terms.number] + positions
        postings = self._postings
        self.n_decoded += len(posting_idx)
        saturation = tf_saturation(
            postings.frequencies[posting_idx],
            postings.dampings[postings.documents[posting_idx]],
        )
        return np.bincount(
            pivot_idx,
            terms.weight * np.ceil(self._peaks[terms.number] * saturation),
            n_pivots,
        )


def _select_top_pivots(
    scan: _TermIterator, bounds: np.ndarray, thresholds: np.ndarray, max_per_query: int
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return each query's top pivots as flat indices, their matching postings, and the queries with pivots left."""
    pivots = [np.empty(0, np.intp)]
    hits = [np.empty(0, np.intp)]
    pending = []
    for query, posting_offset, posting_docs in scan:
        is_pivot = bounds[query] >= thresholds[query]
        (documents,) = is_pivot.nonzero()
        if len(documents) > max_per_query:
            is_pivot[
                documents[
                    np.argpartition(bounds[query].take(documents), -max_per_query)[
                        :-max_per_query
                    ]
                ]
            ] = False
            (documents,) = is_pivot.nonzero()
            pending.append(query)
        if len(documents):
            pivots.append(query * len(is_pivot) + documents)
            hits.append(posting_offset + is_pivot.take(posting_docs).nonzero()[0])
    return np.concatenate(pivots), np.concatenate(hits), pending
