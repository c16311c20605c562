"""Test that per-word encoding produces the same IDs as running the reference tokenizers on full texts."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from landbase.llm import vocabulary
from landbase.llm.vocabulary import Encoder, Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, token_ids

VOCABULARY_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"    \n\t\r~'s1.,aAé́  \u0085\x1c▁東😀", "the", "'ll"])
).map("".join)


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Vocabulary(name), Vocabulary(name).read())


@cache
def pieces(name: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=Vocabulary(name).read())


def encode_reference(name: str, text: str) -> list[int]:
    return (
        pieces(name).encode(text) if name.endswith(".model") else token_ids(name, text)
    )


def encode_texts(
    encoder: Encoder, texts: list[str], end_id: int | None = None
) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_matches_reference_on_edge_case_and_long_texts(name):
    texts = [*EDGE_CASE_TEXTS[1:], generate_prose(1, 70_000), "x" * 5_000, ""]
    assert encoder(name)._goes_by_word
    assert encode_texts(encoder(name), texts, end_id=7) == [
        [*encode_reference(name, text), 7] for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=4))
def test_matches_reference_on_arbitrary_texts(name, texts):
    assert encode_texts(encoder(name), texts) == [
        encode_reference(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_matches_reference_on_latin_letters_and_symbols(name):
    # Some of these split into multiple words when lowercased, or resemble the tokenizer's space marker.
    texts = [
        f"a {char} {char}ing un{char}ed re{char}"
        for char in map(chr, range(0x21, 0x300))
    ]
    fresh_encoder = Encoder(Vocabulary(name), Vocabulary(name).read())
    expected = [encode_reference(name, text) for text in texts]
    assert (
        [encode_texts(fresh_encoder, [text])[0] for text in texts]
        == encode_texts(encoder(name), texts)
        == expected
    )


def test_cache_collisions_and_overflow_do_not_change_output(monkeypatch):
    monkeypatch.setattr(vocabulary, "_N_SLOTS", 16)
    monkeypatch.setattr(vocabulary, "_MAX_REMEMBERED_IDS", 500)
    small_cache_encoder = Encoder(
        Vocabulary(VOCABULARY_FILES[0]), Vocabulary(VOCABULARY_FILES[0]).read()
    )
    for seed in range(8):
        assert encode_texts(small_cache_encoder, [generate_prose(seed, 100)]) == [
            encode_reference(VOCABULARY_FILES[0], generate_prose(seed, 100))
        ]


def test_falls_back_to_full_text_encoding_when_tokens_span_spaces():
    # Synthetic BPE vocabulary that merges "f" with the following space.
    tokens = ["?", "f", " ", "~", "f "]
    model = models.BPE(
        {token: token_id for token_id, token in enumerate(tokens)},
        [("f", " ")],
        unk_token="?",
    )
    spanning_encoder = Encoder(
        Vocabulary("spanning.json"), Tokenizer(model).to_str().encode()
    )
    assert encode_texts(spanning_encoder, ["f f", ""]) == [[4, 1], []]


def test_special_tokens_can_be_encoded_as_plain_text():
    plain_text_vocab = Vocabulary(VOCABULARY_FILES[0], specials_as_text=True)
    assert encode_texts(encoder(VOCABULARY_FILES[0]), ["<|endoftext|>"]) == [[50256]]
    assert (
        50256
        not in encode_texts(
            Encoder(plain_text_vocab, plain_text_vocab.read()), ["<|endoftext|>"]
        )[0]
    )
