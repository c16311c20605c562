"""Block-max posting lists for one shard of an inverted index, and their storage format.

A shard's documents are numbered from 0 in order of length and split into blocks with roughly equal posting counts,
so a block may hold dozens of short documents or a single long one. For every block containing a term, one byte
stores an upper bound on any document's score in that block, as a fraction of the term's maximum score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landbase.llm.arrays import (
    to_arrow_lists,
    sizes_to_offsets,
    parent_indices,
    find_run_offsets,
)
from landbase.llm.utf8 import to_utf8_buffer

DOCUMENT_BITS = 16

# Quantisation levels: a block maximum of m means all scores are below m / LEVELS of the term's maximum score.
LEVELS = 254

_POSTINGS_PER_BLOCK = 1024

# A page holds complete posting lists, sorted by term. Pages are small because they reach Python as rows, and Spark
# sizes batches by row count. Document numbers and frequencies are little-endian unsigned integers.
_POSTINGS_PER_PAGE = 32
_PAGE_TYPE = pa.struct(
    {"terms": pa.list_(pa.int64()), "list_sizes": pa.list_(pa.int32())}
    | dict.fromkeys(("documents", "frequencies", "block_maxima"), pa.binary())
)
DOCUMENT_FIELDS = {
    "doc_ids": pa.int64(),
    "dampings": pa.float64(),
    "blocks": pa.int32(),
}
SHARD_SCHEMA = pa.schema(
    {
        name: pa.list_(dtype)
        for name, dtype in (DOCUMENT_FIELDS | {"pages": _PAGE_TYPE}).items()
    }
)


@dataclass(frozen=True)
class Postings:
    """The posting lists of one shard, as flat arrays.

    ``doc_ids``, ``dampings`` (length normalisation factors) and ``blocks`` have one entry per document, and
    ``terms`` and ``list_sizes`` one per term. ``documents`` and ``frequencies`` hold the concatenated posting
    lists, and ``block_maxima`` their per-block score bounds.
    """

    doc_ids: np.ndarray
    dampings: np.ndarray
    blocks: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def inverted(
        cls,
        doc_ids: np.ndarray,
        dampings: np.ndarray,
        n_terms: np.ndarray,
        terms: np.ndarray,
        frequencies: np.ndarray,
    ) -> Postings:
        """Build the posting lists from terms and frequencies concatenated in document order."""
        # Documents of similar length have similar scores, so sorting by length keeps the block maxima tight.
        length_order = np.argsort(dampings, kind="stable")
        documents = np.repeat(np.argsort(length_order).astype("<u2"), n_terms)
        encoded_terms = pa.array(terms).dictionary_encode()
        distinct_terms = encoded_terms.dictionary.to_numpy()
        term_ranks = np.argsort(np.argsort(distinct_terms))[
            encoded_terms.indices.to_numpy()
        ]
        order = np.argsort(term_ranks << DOCUMENT_BITS | documents)
        list_sizes = np.bincount(term_ranks)

        documents = documents[order]
        dampings = dampings[length_order]
        frequencies = frequencies[order].astype(
            np.min_scalar_type(frequencies.max(initial=0))
        )
        score_levels = (
            LEVELS * tf_saturation(frequencies, dampings[documents]) + 1
        ).astype(np.uint8)
        blocks = parent_indices(
            find_run_offsets(
                sizes_to_offsets(n_terms[length_order])[:-1] // _POSTINGS_PER_BLOCK
            )
        ).astype(np.int32)
        block_maxima = np.maximum.reduceat(
            score_levels,
            np.flatnonzero(_flag_block_starts(blocks[documents], list_sizes)),
        )
        return cls(
            doc_ids[length_order],
            dampings,
            blocks,
            np.sort(distinct_terms),
            list_sizes,
            documents,
            frequencies,
            block_maxima,
        )

    @classmethod
    def from_pages(cls, pages: pa.Table) -> Postings:
        """Deserialise a table with one row per page. The first row also holds the ``DOCUMENT_FIELDS`` lists."""
        flattened_lists = (
            pc.list_flatten(pages[name]).to_numpy()
            for name in (*DOCUMENT_FIELDS, "terms", "list_sizes")
        )
        documents, frequencies, block_maxima = (
            np.concatenate([to_utf8_buffer(chunk)[0] for chunk in pages[name].chunks])
            for name in ("documents", "frequencies", "block_maxima")
        )
        documents = documents.view("<u2")
        return cls(
            *flattened_lists,
            documents,
            frequencies.view(f"<u{len(frequencies) // len(documents)}"),
            block_maxima,
        )

    def opens_block(self) -> np.ndarray:
        """Return a mask of the postings that start a new block within their posting list."""
        return _flag_block_starts(self.blocks[self.documents], self.list_sizes)

    def as_row(self) -> pa.RecordBatch:
        """Serialise the shard as a single row of ``SHARD_SCHEMA``."""
        list_offsets = sizes_to_offsets(self.list_sizes)
        page_term_offsets = find_run_offsets(list_offsets[:-1] // _POSTINGS_PER_PAGE)
        page_posting_offsets = list_offsets[page_term_offsets]
        page_block_offsets = np.searchsorted(
            np.flatnonzero(self.opens_block()), page_posting_offsets
        )
        page_columns = [
            to_arrow_lists(self.terms, page_term_offsets),
            to_arrow_lists(self.list_sizes.astype(np.int32), page_term_offsets),
            to_binary_array(self.documents, page_posting_offsets),
            to_binary_array(self.frequencies, page_posting_offsets),
            to_binary_array(self.block_maxima, page_block_offsets),
        ]
        shard_columns = (
            self.doc_ids,
            self.dampings,
            self.blocks,
            pa.StructArray.from_arrays(page_columns, fields=list(_PAGE_TYPE)),
        )
        return pa.record_batch(
            [to_arrow_lists(values, [0, len(values)]) for values in shard_columns],
            schema=SHARD_SCHEMA,
        )


def tf_saturation(frequencies: np.ndarray, dampings: np.ndarray) -> np.ndarray:
    """Return the saturated term frequency: a document's score as a fraction of the term's maximum score."""
    return frequencies / (dampings + frequencies)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap a flat array and its list offsets as one binary value per list, without copying the values."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _flag_block_starts(blocks: np.ndarray, list_sizes: np.ndarray) -> np.ndarray:
    is_block_start = np.ones(len(blocks), bool)
    is_block_start[1:] = blocks[1:] != blocks[:-1]
    is_block_start[sizes_to_offsets(list_sizes)[:-1]] = True
    return is_block_start
