"""Test sharded search with pruning against brute-force BM25 scoring."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landbase.llm import jobs, sql
from landbase.llm.postings import LEVELS, Postings
from landbase.llm.search import search
from landbase.llm.search_index import SearchIndex, count_terms
from landbase.llm.wand import QueryTerms, ShardSearch, TopK
from tests.llm.support import (
    run_duckdb_sql,
    documents,
    create_df,
    make_edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings

QUERIES_SCHEMA = "query_id bigint, text string"
ROWS = make_edge_case_rows() + [
    (100 + seed, generate_prose(seed % 350, 20 + seed % 350)) for seed in range(400)
]
ROWS += [(900 - i, "many copies tie exactly") for i in range(40)]


def terms_of(text: str | None) -> Counter:
    return Counter(
        re.findall(r"[^\W_]+", "".join(char.lower()[0] for char in text or ""))
    )


def brute_force_top_k(query: Counter, k: int) -> list[tuple[int, float]]:
    corpus = [(doc_id, terms_of(text)) for doc_id, text in ROWS if doc_id is not None]
    mean_length = sum(terms.total() for _, terms in corpus) / len(corpus)
    doc_freqs = Counter(term for _, terms in corpus for term in terms)

    def bm25_score(terms: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * terms.total() / mean_length)
        idfs = {
            t: math.log(1 + (len(corpus) - doc_freqs[t] + 0.5) / (doc_freqs[t] + 0.5))
            for t in terms
            if t in query
        }
        return math.fsum(
            query[t] * idf * terms[t] * 2.2 / (terms[t] + length_norm)
            for t, idf in idfs.items()
        )

    scored_docs = [(doc_id, bm25_score(terms)) for doc_id, terms in corpus]
    return sorted(
        (hit for hit in scored_docs if hit[1]), key=lambda hit: (-hit[1], hit[0])
    )[:k]


@pytest.mark.parametrize(
    ("postings_per_shard", "terms_per_block"), [(1, 40), (10**6, 10**6)]
)
def test_search_matches_brute_force_across_shard_and_block_sizes(
    spark, tmp_path, postings_per_shard, terms_per_block
):
    docs_df = with_conflicting_columns(
        documents(spark, ROWS), "terms", "turn"
    ).repartition(7)
    SearchIndex.build(docs_df, str(tmp_path), postings_per_shard)
    texts = [
        None,
        "",
        "unheardof",
        "the",
        "THE the an",
        "copies tie",
        "東京都 οδοσ",
        generate_prose(51, 40),
        generate_prose(9, 9_000),
    ]
    queries = [*enumerate(texts), (None, "one"), (20, "the the"), (20, "the er")]
    queries_df = with_conflicting_columns(
        create_df(spark, QUERIES_SCHEMA, queries), "doc_id", "score", "shard"
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        results = records(
            search(
                SearchIndex.open(spark, str(tmp_path)),
                queries_df,
                k=5,
                terms_per_block=terms_per_block,
            )
        )

    for query_id, text in [*queries[:-2], (20, "the the er")]:
        hits = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda row: row["rank"],
        )
        expected = brute_force_top_k(terms_of(text), 5)
        assert [(row["rank"], row["doc_id"]) for row in hits] == list(
            enumerate((hit[0] for hit in expected), 1)
        )
        assert [row["score"] for row in hits] == pytest.approx(
            [score for _, score in expected], rel=1e-6
        )


def build_single_shard(texts: list[str], k1: float = 1.2) -> Postings:
    lengths, *terms = count_terms(pa.array(texts))
    return Postings.inverted(
        np.arange(len(texts)), k1 * (0.25 + 0.75 * lengths / lengths.mean()), *terms
    )


@pytest.mark.parametrize("largest_share", [1, 0.02], ids=["all terms", "rare terms"])
def test_pruning_skips_decoding_most_postings(largest_share):
    postings = build_single_shard(
        [generate_prose(seed, 50 + seed % 300) for seed in range(2_000)]
    )
    max_scores = 2.2 * np.log(
        1 + (2_000 - postings.list_sizes + 0.5) / (postings.list_sizes + 0.5)
    )
    *_, terms, frequencies = count_terms(pa.array([generate_prose(299, 349)]))
    term_indices = np.searchsorted(postings.terms, terms)
    query_mask = postings.list_sizes[term_indices] <= largest_share * 2_000

    def run_search(k: int) -> tuple[list[int], int]:
        searcher = ShardSearch(postings, postings.terms, max_scores)
        top_k = TopK(k)
        searcher.search(
            QueryTerms(np.zeros_like(term_indices), term_indices, frequencies).at(
                query_mask
            ),
            [top_k],
        )
        return top_k.doc_ids.tolist(), searcher.n_decoded

    (top_ids, n_decoded), (full_ranking, n_postings) = run_search(5), run_search(2_000)
    assert top_ids == full_ranking[:5] and top_ids[0] == 299
    assert (
        n_postings == postings.list_sizes[term_indices[query_mask]].sum()
        and n_decoded < n_postings / 5
    )


def test_batch_search_is_exact_with_bounded_memory():
    texts = [generate_prose(seed, 50 + seed % 300) for seed in range(2_000)]
    postings = build_single_shard(texts)
    max_scores = 2.2 * np.log(
        1 + (2_000 - postings.list_sizes + 0.5) / (postings.list_sizes + 0.5)
    )
    _, n_terms, terms, frequencies = count_terms(pa.array(texts[::4]))
    query_terms = QueryTerms(
        np.repeat(np.arange(500), n_terms),
        np.searchsorted(postings.terms, terms),
        frequencies,
    )
    searcher = ShardSearch(postings, postings.terms, max_scores)
    top_k_per_query = [TopK(1) for _ in n_terms]
    tracemalloc.start()
    searcher.search(query_terms, top_k_per_query)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [top_k.doc_ids.item() for top_k in top_k_per_query] == list(
        range(0, 2_000, 4)
    )
    assert peak_bytes < 12 << 20


@pytest.mark.parametrize("k1", [0, 1.2])
def test_block_maxima_are_tight_upper_bounds(k1):
    postings = build_single_shard(
        [generate_prose(seed, seed % 700) for seed in range(0, 3_000, 11)]
        + ["the " * 70_000],
        k1,
    )
    exact_maxima = defaultdict(float)
    posting_terms = np.repeat(postings.terms, postings.list_sizes)
    for term, doc_index, frequency in zip(
        posting_terms, postings.documents, postings.frequencies.tolist(), strict=True
    ):
        block_key = (term, postings.blocks[doc_index])
        exact_maxima[block_key] = max(
            exact_maxima[block_key],
            frequency / (frequency + postings.dampings[doc_index]),
        )
    quantized_maxima = b"".join(
        page["block_maxima"] for page in postings.as_row()["pages"][0].as_py()
    )
    assert all(
        level - 1 <= LEVELS * exact_max < level
        for level, exact_max in zip(
            quantized_maxima, exact_maxima.values(), strict=True
        )
    )


@pytest.mark.parametrize("given_rows", [[], [(1, None), (2, " ")]])
def test_empty_index_returns_no_results(spark, tmp_path, given_rows):
    index = SearchIndex.build(documents(spark, given_rows), str(tmp_path))
    assert records(search(index, create_df(spark, QUERIES_SCHEMA, [(1, "word")]))) == []
    assert records(search(index, create_df(spark, QUERIES_SCHEMA, []))) == []


def test_job_matches_reference_sql(spark, sample_zone):
    expected = run_duckdb_sql(
        sql.load_statement("similar_documents"),
        pq.read_table(Path(sample_zone, "documents.parquet")),
    )
    assert_same_rows(jobs.similar_documents(spark, sample_zone), expected)
