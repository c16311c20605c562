"""Test the PartEnum similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landbase.llm import jobs, shared_signatures, sql
from landbase.llm.arrays import sizes_to_offsets
from landbase.llm.jaccard_join import (
    _Candidates,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from landbase.llm.partenum import ENTRY_DTYPE, ShingleSets, SimilarityConfig
from landbase.operators.skew import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from tests.llm.support import (
    run_duckdb_sql,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows, rows
from tests.support.settings import spark_settings

SIMILARITY = SimilarityConfig(shingle_words=4, min_percent=85)


def shingles(text: str | None) -> frozenset:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    )


def make_corpus() -> list[tuple[int, str | None]]:
    """Build a corpus with near-duplicates above and below the threshold, a transitive chain, and boundary pairs."""
    rng = random.Random(3)
    base_words = words_of(generate_prose(1, 160))
    chain_words = words_of(generate_prose(2, 400))
    texts = [None, "", None, "One Two", "one\ttwo", "one two three", "É", "é"]
    for variant in range(70):
        changed_positions = rng.sample(range(160), rng.randint(0, 5))
        texts.append(
            " ".join(
                f"new{variant % 50}" if i in changed_positions else word
                for i, word in enumerate(base_words)
            )
        )
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    numbers = [str(number) for number in range(23)]
    texts += [" ".join(numbers), " ".join(numbers[:20]), " ".join(numbers[4:])]
    texts += [
        f"{' '.join(base_words[:60])} {generate_prose(seed, 40)}" for seed in range(20)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SIMILARITY,
        SimilarityConfig(),
        SimilarityConfig(1, 40, 4, 2),
        SimilarityConfig(1, 100),
        SimilarityConfig(1, 95, 1, 0),
    ],
)
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(similarity):
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 150), 255, 256, 257, 300, 1100] * 3:
        n_different = union_size * (100 - similarity.min_percent) // 100
        n_left_only = rng.choice([0, n_different // 2, rng.integers(n_different + 1)])
        union = rng.integers(0, 2**64, union_size, np.uint64)
        pair = [
            np.sort(union[n_left_only:]),
            np.sort(union[: union_size - n_different + n_left_only]),
        ]
        right, left = (
            similarity.signatures(ShingleSets(hashes, sizes_to_offsets([len(hashes)])))
            for hashes in pair
        )
        common = right[np.isin(right["signature"], left["signature"])]
        assert any(
            (common["band"] == entry["band"]).sum() > entry["spare"] for entry in common
        )


def test_unrelated_texts_rarely_share_signatures():
    sets = ShingleSets.of(
        pa.array([generate_prose(seed, 20 + seed) for seed in range(500)]), 4
    )
    signatures = SIMILARITY.signatures(sets)["signature"]
    assert len(np.unique(signatures)) > 0.998 * len(signatures)


def test_finds_shared_entries_and_spreads_hot_signature_across_shards(monkeypatch):
    monkeypatch.setattr(shared_signatures, "_ENTRIES_PER_TASK", 50)
    rng = np.random.default_rng(2)
    entries = np.zeros(6_000, ENTRY_DTYPE)
    entries["signature"], entries["set_key"] = rng.integers(
        1, 5_000, 6_000
    ), rng.integers(0, 2**40, 6_000)
    entries["signature"][::3] = 0
    entries[-100:] = entries[:100]
    bundles = pa.concat_batches(
        [
            shared_signatures._bundle_entries_by_shard(chunk, 7)
            for chunk in np.split(entries, 60)
        ]
    )
    shard_batches = [
        bundles.filter(bundles["shard"].to_numpy() == shard) for shard in range(7)
    ]
    actual = pa.concat_batches(
        [
            out
            for batch in shard_batches
            for out in shared_signatures._emit_shared_entries([batch])
        ]
    )

    distinct = np.unique(entries)
    expected = distinct[np.bincount(distinct["signature"])[distinct["signature"]] > 1]
    assert {tuple(row.values()) for row in actual.to_pylist()} == set(expected.tolist())
    assert max(batch.nbytes for batch in shard_batches) < bundles.nbytes / 4


def test_groups_match_sql_with_oversized_cells_and_broadcast_disabled(spark):
    docs = documents(spark, make_corpus())
    with spark_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        groups = find_similar_groups(docs, SIMILARITY, tile_bytes=30_000)
    assert_same_rows(
        groups,
        run_duckdb_sql(sql.load_statement("near_duplicate_groups"), docs.toArrow()),
    )


def test_short_text_cell_is_tiled_by_pair_count_without_losing_matches(
    spark, monkeypatch
):
    tile_sizes = []
    original_links = _Candidates._links

    def record_tile_sizes(candidates: _Candidates, tiled, spanning: bool):
        tile_sizes.extend(
            size for *_, size in rows(tiled.groupBy("cell", "tile").count())
        )
        return original_links(candidates, tiled, spanning)

    monkeypatch.setattr(_Candidates, "_links", record_tile_sizes)
    docs = documents(
        spark,
        make_corpus()
        + [(1_000 + n, f"{generate_prose(9, 60)} {n}") for n in range(400)],
    )
    with spark_settings(spark, {ROWS_PER_TASK_SETTING: str(40 * 40)}):
        groups = find_similar_groups(docs, SIMILARITY)
    # Sets are assigned to tiles randomly, so the limit of 40 only holds on average.
    assert max(tile_sizes) < 2 * 40
    assert_same_rows(
        groups,
        run_duckdb_sql(sql.load_statement("near_duplicate_groups"), docs.toArrow()),
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    representative_ids = {}
    for doc_id, text in make_corpus():
        representative_ids.setdefault(shingles(text), doc_id)
    expected = [
        (representative_ids[a], representative_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(representative_ids, 2)
        if 100 * len(a & b) >= 85 * len(a | b)
    ]
    pairs, members = find_similar_pairs(
        documents(spark, make_corpus()), SIMILARITY, tile_bytes=60_000
    )
    assert 0.85 in [jaccard for *_, jaccard in expected]
    assert_same_rows(pairs, expected)
    assert_same_rows(
        members,
        [
            (doc_id, representative_ids[shingles(text)] if text else doc_id)
            for doc_id, text in make_corpus()
        ],
    )


def test_deduplication_keeps_one_row_per_group_for_edge_case_rows(spark):
    duplicate_rows = [
        (90, generate_prose(50, 60_000) + " tail"),
        (91, "ONE"),
        (None, generate_prose(52, 30)),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + duplicate_rows),
        "row_key",
        "group",
        "fingerprint",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), set(make_edge_case_rows()))


def test_empty_input_returns_no_groups(spark):
    assert rows(find_similar_groups(documents(spark, []))) == []


def test_job_matches_reference_sql(spark, sample_zone):
    docs = pq.read_table(Path(sample_zone, "documents.parquet"))
    expected = run_duckdb_sql(sql.load_statement("near_duplicate_groups"), docs)
    assert_same_rows(jobs.near_duplicate_groups(spark, sample_zone), expected)
