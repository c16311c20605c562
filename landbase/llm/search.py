"""Exact top-k BM25 search for a table of queries.

The index is read in place and never shuffled. Queries are split into size-bounded blocks, each of which takes
one broadcast and one index scan. A task searches a few shards sequentially, carrying each query's score
threshold from one shard to the next. All tasks score with corpus-wide statistics, so merging their results
gives the exact global top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from landbase.functions.columns import named
from landbase.llm.arrays import from_arrow_lists, parent_indices, split_batches_by_bytes
from landbase.llm.frames import SANITIZED_TEXT
from landbase.llm.postings import DOCUMENT_FIELDS, Postings
from landbase.llm.search_index import SearchIndex, count_terms
from landbase.llm.wand import SCORE_UNIT, QueryTerms, ShardSearch, TopK
from landbase.operators.skew import lookup_join
from landbase.workspace import materialize_as_table, write_temp_files

_RESULT_SCHEMA = "query_id bigint, doc_id bigint, score double"
_SHARDS_PER_TASK = 32


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    terms_per_block: int = 1_000_000,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    ``queries`` must have ``query_id`` and ``text``; other columns are ignored. Terms are weighted by their frequency
    in the query. Ties go to the smaller ``doc_id``. A block holds at most ``terms_per_block`` terms and result slots,
    of up to 32 bytes each. Its longest query does not count towards this limit, so long queries are never truncated.

    Only documents that share a term with the query match, so null or empty text and empty input produce no rows.
    Rows with the same ``query_id``, including null, are merged into one query using the maximum frequency of
    each term.
    """
    if k < 1 or terms_per_block < 1:
        raise ValueError("k and the size of a block must be positive")
    spark = queries.sparkSession
    # Use a multiple of the core count so every task wave is full, since each block waits for its last task.
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * max(index.shards.count() // (_SHARDS_PER_TASK * n_cores), 1)
    exploded_shards = index.shards.coalesce(n_tasks).selectExpr(
        *DOCUMENT_FIELDS, "posexplode(pages) AS (page_no, page)"
    )
    # Use empty arrays instead of nulls: Spark takes quadratic time to write consecutive nulls to Arrow.
    pages = exploded_shards.select(
        *named(
            **{name: f"if(page_no = 0, {name}, array())" for name in DOCUMENT_FIELDS}
        ),
        "page.*",
    )
    weighted_queries = materialize_as_table(_weight_query_terms(queries, index.terms))
    result_paths = [
        _search_block(pages, _QueryBlock.of(block), k)
        for block in _split_into_query_blocks(weighted_queries, k, terms_per_block)
    ]
    return spark.read.parquet(*result_paths)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries. ``asked`` holds their terms, encoded as indices into the distinct ``terms`` array."""

    ids: pa.Array
    asked: QueryTerms
    terms: np.ndarray
    peaks: np.ndarray

    @classmethod
    def of(cls, weighted_queries: DataFrame) -> _QueryBlock:
        queries = weighted_queries.select(
            "query_id", "terms.term", "terms.weight", "terms.peak"
        ).toArrow()
        terms, offsets = from_arrow_lists(queries["term"])
        distinct_terms, first_indices, term_indices = np.unique(
            terms, return_index=True, return_inverse=True
        )
        weights, max_scores = (
            pc.list_flatten(queries[name]).to_numpy() for name in ("weight", "peak")
        )
        query_terms = QueryTerms(
            parent_indices(offsets), term_indices.astype(np.int32), weights
        )
        return cls(
            queries["query_id"].combine_chunks(),
            query_terms,
            distinct_terms,
            max_scores[first_indices],
        )

    def best_in(self, shards: Iterator[Postings], k: int) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` documents for each query across the given shards."""
        collectors = [TopK(k) for _ in self.ids]
        for postings in shards:
            ShardSearch(postings, self.terms, self.peaks).search(self.asked, collectors)
        if collectors:
            query_ids = self.ids.take(
                np.repeat(
                    np.arange(len(collectors)),
                    [len(top_k.scores) for top_k in collectors],
                )
            )
            doc_ids = np.concatenate([top_k.doc_ids for top_k in collectors])
            scores = np.concatenate([top_k.scores for top_k in collectors]) * SCORE_UNIT
            yield pa.record_batch(
                {"query_id": query_ids, "doc_id": doc_ids, "score": scores}
            )


def _weight_query_terms(queries: DataFrame, corpus_terms: DataFrame) -> DataFrame:
    """Return each query with its weighted terms in index order, dropping terms that are not in the corpus."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            _, n_terms, terms, frequencies = count_terms(batch["text"])
            query_ids = batch["query_id"].take(
                np.repeat(np.arange(len(batch)), n_terms)
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "term": terms,
                    "weight": frequencies.astype(np.int32),
                }
            )

    texts = queries.select(*named(query_id="bigint(query_id)", text=SANITIZED_TEXT))
    terms = texts.mapInArrow(tokenize, "query_id bigint, term bigint, weight int")
    distinct_terms = terms.groupBy("query_id", "term").agg(
        F.max("weight").alias("weight")
    )
    matched_terms = lookup_join(distinct_terms, corpus_terms, ["term"], "inner")
    return matched_terms.groupBy("query_id").agg(
        *named(terms="sort_array(collect_list(struct(term, weight, peak)))")
    )


def _split_into_query_blocks(
    weighted_queries: DataFrame, k: int, terms_per_block: int
) -> list[DataFrame]:
    """Hash-partition the queries, increasing the number of blocks until each is within the size limit."""
    n_blocks, size_expr = 1, f"size(terms.term) + {k}L"
    while True:
        block_column = expr(f"pmod(xxhash64(query_id), {n_blocks})")
        block_sizes = weighted_queries.groupBy(block_column).agg(
            *named(size=f"sum({size_expr}) - max({size_expr})")
        )
        max_size = block_sizes.selectExpr("coalesce(max(size), 0)").first()[0]
        if max_size <= terms_per_block:
            return [
                weighted_queries.where(block_column == block_id)
                for block_id in range(n_blocks)
            ]
        n_blocks = n_blocks * max_size // terms_per_block + 1


def _search_block(pages: DataFrame, block: _QueryBlock, k: int) -> str:
    """Search the full index for one query block, write the ranked results and return their path."""
    broadcast_block = pages.sparkSession.sparkContext.broadcast(block)
    try:
        candidates = pages.mapInArrow(
            lambda batches: broadcast_block.value.best_in(
                _reassemble_shards(batches), k
            ),
            _RESULT_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
        )
        top_results = candidates.select(
            "query_id", rank.alias("rank"), "doc_id", "score"
        ).where(f"rank <= {k}")
        return write_temp_files(top_results, "parquet", "zstd")
    finally:
        broadcast_block.destroy()


def _reassemble_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
    """Reassemble shards from their pages. Only the first page of each shard has the document ids."""
    pages = []
    for batch in batches:
        shard_starts = pc.indices_nonzero(
            pc.list_value_length(batch["doc_ids"])
        ).to_pylist()
        for start, end in pairwise(sorted({0, *shard_starts, len(batch)})):
            if pages and start in shard_starts:
                yield Postings.from_pages(pa.Table.from_batches(pages))
                pages = []
            pages.append(batch.slice(start, end - start))
    if pages:
        yield Postings.from_pages(pa.Table.from_batches(pages))
