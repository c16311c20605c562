"""A block-max inverted index, sharded by document, with corpus-wide statistics.

A term is a lowercased alphanumeric sequence, stored as its 64-bit hash. The first pass computes the mean
document length, which the block maxima depend on. In the second pass, each task builds size-bounded shards
from the texts it reads, so no texts or postings are shuffled to build the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline
from pyspark.sql.pandas.types import from_arrow_schema

from landbase.functions.columns import named
from landbase.llm.arrays import (
    split_batches_by_rows,
    split_batches_by_bytes,
    count_values_per_list,
)
from landbase.llm.frames import select_texts
from landbase.llm.postings import DOCUMENT_BITS, SHARD_SCHEMA, Postings
from landbase.llm.words import WordHashes, is_alphanumeric
from landbase.sources.folders import join_path

# A shard is flushed once it reaches this many documents. Its last batch can bring it to nearly twice this size.
_MAX_DOCUMENTS_PER_SHARD = 1 << DOCUMENT_BITS - 1
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class Bm25Params:
    """BM25 scoring parameters."""

    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 1:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1")


@dataclass(frozen=True)
class SearchIndex:
    """A persisted index. ``shards`` has one row per shard; ``terms`` has each term's ``n_documents`` and ``peak``.

    ``peak`` is the upper bound on a term's score. For a term that occurs in n of N documents, it is
    (k1 + 1) * ln(1 + (N - n + 0.5) / (n + 0.5)).
    """

    shards: DataFrame
    terms: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        postings_per_shard: int = 1 << 20,
        bm25: Bm25Params = Bm25Params(),
    ) -> SearchIndex:
        """Index the ``text`` of every row without truncation. Fails if ``folder`` already contains an index.

        Null or empty text is a zero-length document, which counts in the statistics but never matches. Duplicate
        rows are indexed as separate documents. Rows with a null ``doc_id`` are dropped because results could not
        identify them. Other columns are ignored. Empty input produces an index that matches nothing.
        """
        texts = select_texts(docs).where("doc_id IS NOT NULL")
        partition_counts = texts.select("text").mapInArrow(
            _count_words, "n_documents bigint, n_words bigint"
        )
        n_documents, n_words = partition_counts.selectExpr(
            "coalesce(sum(n_documents), 0)", "sum(n_words)"
        ).first()
        mean_length = n_words / n_documents if n_words else 1.0

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_ids, lengths, *term_arrays in _split_into_shards(
                batches, postings_per_shard
            ):
                length_norms = bm25.k1 * (1 - bm25.b + bm25.b * lengths / mean_length)
                yield Postings.inverted(doc_ids, length_norms, *term_arrays).as_row()

        spark = docs.sparkSession
        schema = from_arrow_schema(SHARD_SCHEMA)
        texts.mapInArrow(build_shards, schema).write.options(
            **_SINGLE_ROW_GROUP_OPTIONS
        ).parquet(join_path(folder, "shards"))
        shards = spark.read.schema(schema).parquet(join_path(folder, "shards"))
        shard_terms = shards.select(
            *named(term="flatten(pages.terms)", size="flatten(pages.list_sizes)")
        )
        max_score_expr = f"{bm25.k1 + 1}D * ln(1 + ({n_documents} - sum(size) + 0.5D) / (sum(size) + 0.5D))"
        grouped_by_term = shard_terms.select(
            inline(arrays_zip("term", "size"))
        ).groupBy("term")
        grouped_by_term.agg(
            *named(n_documents="sum(size)", peak=max_score_expr)
        ).write.parquet(join_path(folder, "terms"))
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SearchIndex:
        """Open an index that ``build`` wrote to ``folder``."""
        return cls(
            spark.read.parquet(join_path(folder, "shards")),
            spark.read.parquet(join_path(folder, "terms")),
        )


def count_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text word counts and distinct term counts, followed by flat arrays of terms and frequencies."""
    words = WordHashes.of(pc.utf8_lower(texts), is_alphanumeric)
    terms, frequencies, offsets = count_values_per_list(
        words.hashes.view(np.int64), words.bounds
    )
    return words.counts, np.diff(offsets), terms, frequencies.astype("<u4")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_documents = n_words = 0
    for batch in split_batches_by_bytes(batches):
        is_word_char = is_alphanumeric(
            np.frombuffer(
                "\n".join(["", *batch["text"].to_pylist()]).encode("utf-32-le"), "<u4"
            )
        )
        n_documents = n_documents + len(batch)
        n_words = n_words + np.count_nonzero(is_word_char[1:] > is_word_char[:-1])
    yield pa.record_batch({"n_documents": [n_documents], "n_words": [n_words]})


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], postings_per_shard: int
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids and ``count_terms`` arrays for each shard."""
    buffer = []
    for batch in split_batches_by_bytes(
        split_batches_by_rows(batches, _MAX_DOCUMENTS_PER_SHARD)
    ):
        buffer.append((batch["doc_id"].to_numpy().copy(), *count_terms(batch["text"])))
        n_documents, n_postings = (
            sum(len(chunk[field]) for chunk in buffer) for field in (0, -1)
        )
        if n_documents >= _MAX_DOCUMENTS_PER_SHARD or n_postings >= postings_per_shard:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer = []
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
