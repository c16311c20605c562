"""Test the sum-of-squares bin packing heuristic and verify that no token is dropped or duplicated."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landbase.llm import jobs
from landbase.llm.packing import (
    pack_documents,
    explode_pieces,
    build_padding_report,
    pack_sum_of_squares,
    fill_window_gaps,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    records,
    read_table_rows,
    token_ids,
    with_conflicting_columns,
)
from tests.support.compare import rows

VOCABULARY = jobs.PACKING_VOCABULARY


def compute_brute_force_fills(lengths: list[int], window_size: int) -> list[int]:
    def score(fills: list[int]) -> int:
        return sum(
            count**2 for fill, count in Counter(fills).items() if 0 < fill < window_size
        )

    fills = []
    for length in lengths:
        candidates = [*fills, 0]
        feasible_indices = [
            i for i, fill in enumerate(candidates) if fill + length <= window_size
        ]
        outcomes = {
            i: [*candidates[:i], candidates[i] + length, *candidates[i + 1 :]]
            for i in feasible_indices
        }
        best_index = min(
            feasible_indices, key=lambda i: (score(outcomes[i]), -candidates[i])
        )
        fills = [fill for fill in outcomes[best_index] if fill]
    return sorted(fills)


def get_window_fills(windows: list) -> list[int]:
    return sorted(sum(piece.length for piece in pieces) for pieces in windows)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_placement_minimises_the_sum_of_squares(lengths):
    assert get_window_fills(
        pack_sum_of_squares(lengths, 12)
    ) == compute_brute_force_fills(lengths, 12)


def test_sum_of_squares_opens_new_window_to_avoid_repeating_fill_level():
    # Best-fit packing would fill another window to 8, wasting 1 token in each.
    assert get_window_fills(pack_sum_of_squares([4, 4, 4, 4, 4, 4], 9)) == [4, 4, 8, 8]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=30), st.integers(0, 6))
def test_gap_filling_preserves_tokens_and_leaves_at_most_one_underfilled_window(
    lengths, max_gap
):
    windows = fill_window_gaps(pack_sum_of_squares(lengths, 32), 32, max_gap)
    packed_positions = [
        (p.document, pos)
        for pieces in windows
        for p in pieces
        for pos in range(p.start, p.start + p.length)
    ]
    assert sorted(packed_positions) == [
        (doc_index, pos)
        for doc_index, length in enumerate(lengths)
        for pos in range(length)
    ]
    assert all(32 - max_gap <= fill <= 32 for fill in get_window_fills(windows)[1:])


def test_sum_of_squares_packs_long_stream_efficiently_without_gap_filling():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.5, 1)) + 1 for _ in range(20_000)]
    assert sum(lengths) / (4096 * len(pack_sum_of_squares(lengths, 4096))) > 0.99


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    input_rows = make_edge_case_rows() + [(77, generate_prose(77, 300))] * 200
    docs = with_conflicting_columns(
        documents(spark, input_rows), "stream", "draw", "pieces"
    )
    packed = pack_documents(
        docs, VOCABULARY, end_id=2, window=100, pad_id=9, stream_bytes=60_000
    )
    sequences = records(packed)

    token_counts = Counter()
    for sequence in sequences:
        ids, n_tokens, offset = (
            np.frombuffer(sequence["token_ids"], "<u4").tolist(),
            sequence["n_tokens"],
            0,
        )
        assert len(ids) == (n_tokens if n_tokens in (1, 2, 4, 8, 16, 32, 64) else 100)
        assert set(ids[n_tokens:]) <= {9}
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            piece_tokens = enumerate(
                ids[offset : offset + piece["length"]], piece["start"]
            )
            token_counts.update(
                (piece["doc_id"], piece["doc_tokens"], pos, token)
                for pos, token in piece_tokens
            )
            offset += piece["length"]
        assert offset == n_tokens
    tokenized_docs = [
        (doc_id, [*token_ids(VOCABULARY.path, text), 2]) for doc_id, text in input_rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)

    rerun = pack_documents(
        docs.repartition(5),
        VOCABULARY,
        end_id=2,
        window=100,
        pad_id=9,
        stream_bytes=60_000,
    )
    assert rows(explode_pieces(rerun)) == rows(explode_pieces(packed))


@pytest.mark.parametrize(
    "copied", [(7, generate_prose(7, 40)), (None, None)], ids=["text", "nulls"]
)
def test_duplicate_rows_are_balanced_across_streams(spark, copied):
    docs = documents(
        spark,
        [copied] * 3_000
        + [(doc_id, generate_prose(doc_id, 40)) for doc_id in range(100, 400)],
    )
    pieces = records(
        explode_pieces(
            pack_documents(docs, VOCABULARY, end_id=2, window=256, stream_bytes=100_000)
        )
    )
    first_pieces = [piece for piece in pieces if piece["start"] == 0]
    assert Counter(piece["doc_id"] for piece in first_pieces) == {
        copied[0]: 3_000
    } | dict.fromkeys(range(100, 400), 1)
    assert sum(piece["length"] for piece in pieces) == sum(
        piece["doc_tokens"] for piece in first_pieces
    )
    docs_per_stream = Counter(piece["sequence_id"] >> 32 for piece in first_pieces)
    assert len(docs_per_stream) > 3 and max(docs_per_stream.values()) < 1.3 * len(
        first_pieces
    ) / len(docs_per_stream)


def test_job_packs_sample_corpus_efficiently(spark, sample_zone):
    expected_ids = {
        row["doc_id"]: [*token_ids(VOCABULARY.path, row["text"]), 2]
        for row in read_table_rows(sample_zone, "documents")
    }
    pieces = records(jobs.build_packing_report(spark, sample_zone))
    packed_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == packed_lengths[piece["doc_id"]]
        packed_lengths[piece["doc_id"]] += piece["length"]
        piece_token_ids = expected_ids[piece["doc_id"]][
            piece["start"] : packed_lengths[piece["doc_id"]]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(piece_token_ids, "<u4"))
    assert packed_lengths == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
    assert (
        packed_lengths.total()
        / (4096 * len({piece["sequence_id"] for piece in pieces}))
        > 0.99
    )


def test_empty_input_returns_no_sequences(spark):
    assert rows(
        build_padding_report(pack_documents(documents(spark, []), VOCABULARY, 2))
    ) == [(0, 0, 0, 0)]


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="window"):
        pack_documents(documents(spark, []), VOCABULARY, 2, window=0)


def test_sequences_follow_order_column_with_nulls_last(spark):
    docs = documents(
        spark, [(n, generate_prose(n, 60)) for n in range(300)]
    ).selectExpr("*", "nullif(-doc_id, -7) AS `my slot`")
    sequences = pack_documents(
        docs.repartition(5),
        VOCABULARY,
        2,
        window=32,
        stream_bytes=20_000,
        order="my slot",
    )
    first_pieces = (
        explode_pieces(sequences).where("start = 0").orderBy("sequence_id").collect()
    )
    assert [piece.doc_id for piece in first_pieces] == [
        *(n for n in reversed(range(300)) if n != 7),
        7,
    ]
    assert first_pieces[-1].sequence_id >> 32 > 3
