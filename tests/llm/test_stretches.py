"""Test that chunking long texts reduces memory use without changing words, shingles or tokens."""

from __future__ import annotations

import tracemalloc
from functools import partial
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landbase.llm import stretches
from landbase.llm.partenum import ShingleSets
from landbase.llm.search_index import count_terms
from landbase.llm.words import WordHashes, Words, is_alphanumeric, is_not_space
from tests.llm.support import generate_prose, words_of
from tests.llm.test_vocabulary import (
    VOCABULARY_FILES,
    EDGE_CASE_TEXT_STRATEGY,
    encode_texts,
    encoder,
    encode_reference,
)

TEXTS_STRATEGY = st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=4)


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@settings(max_examples=200, deadline=None, database=None)
@given(texts=TEXTS_STRATEGY, length=st.integers(1, 9))
def test_chunking_preserves_tokens(name, texts, length):
    with mock.patch.object(stretches, "STRETCH_LENGTH", length):
        assert encode_texts(encoder(name), texts) == [
            encode_reference(name, text) for text in texts
        ]


@pytest.mark.parametrize("in_word", [is_not_space, is_alphanumeric])
@settings(deadline=None, database=None)
@given(texts=TEXTS_STRATEGY, length=st.integers(1, 9))
def test_chunking_preserves_words(in_word, texts, length):
    with mock.patch.object(stretches, "STRETCH_LENGTH", length):
        actual, expected = (
            cls.of(pa.array(texts, pa.string()), in_word) for cls in (WordHashes, Words)
        )
    assert (actual.hashes.tolist(), actual.bounds.tolist()) == (
        expected.hashes.tolist(),
        expected.bounds.tolist(),
    )


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.text("ab \n", max_size=40), max_size=4),
    length=st.integers(1, 9),
    n=st.integers(1, 4),
)
def test_preserves_shingles_across_chunk_boundaries(texts, length, n):
    with mock.patch.object(stretches, "STRETCH_LENGTH", length):
        sizes = ShingleSets.of(pa.array(texts, pa.string()), n).sizes
    expected_sets = (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in map(words_of, texts)
    )
    assert sizes.tolist() == list(map(len, expected_sets))


@pytest.mark.parametrize("result", ["shingles", "terms", "tokens"])
def test_peak_memory_is_bounded_for_long_text(result):
    operations = {
        "shingles": partial(ShingleSets.of, n_words=4),
        "terms": count_terms,
        "tokens": encoder(VOCABULARY_FILES[0]).encode,
    }
    operation = operations[result]
    passage = generate_prose(1, 20_000) + " "
    operation(pa.array([passage]))
    texts = pa.array([passage * 150])
    tracemalloc.start()
    try:
        operation(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * texts.nbytes
