"""Encode texts as token ids of a public vocabulary, caching the ids of each distinct word.

In common tokenizers, a token never crosses the boundary before a single space, on either side of a single
line feed, or between a word and a trailing comma or full stop. Texts are split at those boundaries and the
ids of each piece are cached, which is several times faster than tokenising every occurrence. If splitting
changes the ids of a probe text, the encoder falls back to tokenising whole texts.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landbase.llm.arrays import sizes_to_offsets, hash_segments, concat_ranges
from landbase.llm.stretches import tokenize_in_chunks

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Per-worker word cache: 64 MB for the hash table slots, and at most as much again for the token ids.
_N_SLOTS = 1 << 22
_MAX_REMEMBERED_IDS = 1 << 24

_WORDS_PER_BATCH = 256

# Possible lead bytes of a UTF-8 encoded whitespace character.
_SPACE_LEAD_BYTES = (*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3)

# UTF-8 bytes of Latin letters, excluding two that also occur in the multiplication and division signs.
_LETTER_BYTES = {
    *string.ascii_letters.encode(),
    *range(0xC3, 0xCA),
    *range(0x80, 0xC0),
} - {0x97, 0xB7}
_IS_LETTER_BYTE = np.array([byte in _LETTER_BYTES for byte in range(256)])

# Markers that byte-level and SentencePiece vocabularies use for the leading space of a word's first token.
_WORD_START_MARKERS = ("Ġ", "▁")

# SentencePiece encodes a space as this character, and also treats it as a space in the input.
_SPACE_MARK = "▁".encode()

_SINGLE_SPACE = re.compile(
    b"(?<![ %c]) (?=[^%b])" % (_SPACE_MARK[-1], bytes(_SPACE_LEAD_BYTES))
)

_PROBE_TEXT = "One of the words  in a line,\n and it's 12.5 % of  the café's «Total» - 東京 is One too.\nOne more\n(end) "


@dataclass(frozen=True)
class Vocabulary:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable. Special tokens are
    never added. The tokenizers library parses a literal special token in the text, such as
    ``<|endoftext|>``, as that token unless ``specials_as_text`` is set.
    """

    path: str
    specials_as_text: bool = False

    def on_executors(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the model file (a few MB) and return a function that gets the current worker's encoder."""
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        broadcast_state = spark.sparkContext.broadcast({"model": self.read()})

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = Encoder(
                    self, broadcast_state.value["model"]
                )
            return broadcast_state.value["encoder"]

        return get_encoder

    def read(self) -> bytes:
        """Return the contents of the model file."""
        return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), self.path).read_bytes()


class Encoder:
    """A loaded tokenizer with a cache of token ids for recently seen words."""

    def __init__(self, vocabulary: Vocabulary, model: bytes) -> None:
        if vocabulary.path.endswith(".model"):
            processor = SentencePieceProcessor(model_proto=model)
            # SentencePiece prepends a space to its input, which should happen once per text, not once per word.
            self._prefix = b" "
            n_leading = len(processor.encode("\n"))
            self._tokenize = lambda text: processor.encode("\n" + text)[n_leading:]
            tokenize_full_text = processor.encode
            self.id_of = lambda token: (
                None
                if processor.is_unknown(token_id := processor.piece_to_id(token))
                else token_id
            )
            tokens, word_suffix = (
                processor.id_to_piece(list(range(len(processor)))),
                None,
            )
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(model)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = vocabulary.specials_as_text
            self._prefix = b""
            self._tokenize = lambda text: tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
            tokenize_full_text = self._tokenize
            self.id_of = tokenizer.token_to_id
            tokens = [
                tokenizer.id_to_token(i) or ""
                for i in range(max(tokenizer.get_vocab().values()) + 1)
            ]
            word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)

        self._marks_ends = bool(word_suffix)
        self._is_marked = np.array(
            [
                (
                    t.endswith(word_suffix)
                    if word_suffix
                    else t.startswith(_WORD_START_MARKERS)
                )
                for t in tokens
            ]
        )
        self._mark, self._separator = (
            ("\n", "\n") if self._tokenize("\n") else ("~", " ~ ")
        )
        self._separator_ids = self._tokenize(self._separator)
        self._forget_words()
        self._goes_by_word = len(self._separator_ids) == 1 and (
            self._encode_by_word([self._prefix + _PROBE_TEXT.encode()])[0].tolist()
            == tokenize_full_text(_PROBE_TEXT)
        )
        if not self._goes_by_word:
            self._prefix = b""
            self._tokenize = tokenize_full_text

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets for non-null ``texts``, appending ``end_id`` to each if given."""
        utf8_texts = [
            text and self._prefix + text
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        if self._goes_by_word:
            ids, offsets = tokenize_in_chunks(
                utf8_texts, _SINGLE_SPACE, self._encode_by_word
            )
        else:
            ids, counts = self._tokenize_each([text.decode() for text in utf8_texts])
            offsets = sizes_to_offsets(counts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._n_ids > _MAX_REMEMBERED_IDS:
            self._forget_words()
        text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets(
            np.array([len(text) for text in texts], np.int64)
        )
        word_offsets = _find_split_offsets(text_bytes, text_offsets)
        keys = hash_segments(text_bytes, word_offsets).view(np.int64)
        entries = self._slots.take(keys & (_N_SLOTS - 1))

        cache_misses = np.flatnonzero(entries["key"] != keys)
        if len(cache_misses):
            new_keys, first_indices, inverse = np.unique(
                keys[cache_misses], return_index=True, return_inverse=True
            )
            starts = word_offsets[cache_misses[first_indices]]
            stops = word_offsets[cache_misses[first_indices] + 1]
            entries[cache_misses] = self._learn(
                new_keys, text_bytes, starts, stops - starts
            )[inverse]
        counts = entries["count"].astype(np.int64)
        return (
            self._ids[concat_ranges(entries["start"], counts)],
            sizes_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _learn(
        self,
        keys: np.ndarray,
        text_bytes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Tokenise uncached words and cache their ids, batching wherever the output can be split back into words."""
        is_plain = _plain_word_mask(text_bytes, starts, lengths) & self._is_marked.any()
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        words = {
            i: text_bytes[starts[i] : starts[i] + lengths[i]].tobytes().decode()
            for i in other_indices.tolist()
        }
        # Surrounding whitespace, except one leading space, could merge with a separator, so such words are not batched.
        batchable_flags = (
            "" != word.strip() == word.removeprefix(" ") and self._mark not in word
            for word in words.values()
        )
        is_batchable = np.fromiter(batchable_flags, bool)
        unbatchable_indices = other_indices[~is_batchable]
        batchable_indices = other_indices[is_batchable]
        tokenized = [
            self._tokenize_each([words[i] for i in unbatchable_indices.tolist()]),
            *(
                self._tokenize_together([words[i] for i in batch.tolist()])
                for batch in _batch_words(batchable_indices)
            ),
            *(
                self._tokenize_plain(
                    text_bytes[concat_ranges(starts[batch], lengths[batch])]
                )
                for batch in _batch_words(plain_indices)
            ),
        ]
        order = np.concatenate([unbatchable_indices, batchable_indices, plain_indices])
        ids, counts = map(np.concatenate, zip(*tokenized, strict=True))
        offsets = self._n_ids + sizes_to_offsets(counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1] * 5 // 4)
        self._ids[offsets[0] : offsets[-1]] = ids
        self._n_ids = offsets[-1]

        entries = np.empty(len(keys), self._slots.dtype)
        entries["key"], entries["start"][order], entries["count"][order] = (
            keys,
            offsets[:-1],
            counts,
        )
        self._slots[keys & (_N_SLOTS - 1)] = entries
        return entries

    def _tokenize_plain(self, text_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise concatenated plain words in one call, splitting the ids at word-start or word-end tokens."""
        text = text_bytes.tobytes().decode()
        ids = np.array(self._tokenize(text), np.int32)
        boundaries = np.flatnonzero(self._is_marked[ids])
        if len(boundaries) != text.count(" "):
            return self._tokenize_together([f" {word}" for word in text.split(" ")[1:]])
        return ids, (
            np.diff(boundaries, prepend=-1)
            if self._marks_ends
            else np.diff(boundaries, append=len(ids))
        )

    def _tokenize_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise separator-joined words in one call, or individually if any word yields the separator token."""
        ids = np.array(self._tokenize(self._separator.join([*words, ""])), np.int32)
        separator_positions = np.flatnonzero(ids == self._separator_ids[0])
        if len(separator_positions) != len(words):
            return self._tokenize_each(words)
        return (
            np.delete(ids, separator_positions),
            np.diff(separator_positions, prepend=-1) - 1,
        )

    def _tokenize_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [self._tokenize(text) for text in texts]
        flat_ids = np.array(
            [token_id for ids in ids_per_text for token_id in ids], np.int32
        )
        return flat_ids, np.array([len(ids) for ids in ids_per_text], np.int64)

    def _forget_words(self) -> None:
        self._slots = np.zeros(
            _N_SLOTS, [("key", np.int64), ("start", np.int32), ("count", np.int32)]
        )
        self._ids = np.empty(0, np.int32)
        self._n_ids = 0


def _plain_word_mask(
    text_bytes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that consist of one space followed by Latin letters, which is the common case."""
    is_letter = _IS_LETTER_BYTE[text_bytes[concat_ranges(starts, lengths)]]
    n_letters = np.add.reduceat(
        is_letter, sizes_to_offsets(lengths)[:-1], dtype=np.int64
    )
    return (text_bytes[starts] == 0x20) & (n_letters == lengths - 1) & (n_letters > 0)


def _batch_words(word_indices: np.ndarray) -> list[np.ndarray]:
    return [
        word_indices[start : start + _WORDS_PER_BATCH]
        for start in range(0, len(word_indices), _WORDS_PER_BATCH)
    ]


def _find_split_offsets(text_bytes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the text boundaries and of the split points that no token crosses."""
    is_space_lead_byte = np.zeros(256, bool)
    is_space_lead_byte[list(_SPACE_LEAD_BYTES)] = True
    is_split = np.zeros(len(text_bytes) + 1, bool)
    is_split[text_offsets] = True
    previous = text_bytes[:-2]
    current = text_bytes[1:-1]
    spaces = (
        np.flatnonzero(
            (current == 0x20) & (previous != 0x20) & (previous != _SPACE_MARK[-1])
        )
        + 1
    )
    newlines = (
        np.flatnonzero((current == 0x0A) & (previous > 0x20) & (previous < 0x7F)) + 1
    )
    spaces, newlines = (
        pos[~(is_space_lead_byte[text_bytes[pos + 1]] | is_split[pos + 1])]
        for pos in (spaces, newlines)
    )
    is_split[spaces] = is_split[newlines] = is_split[newlines + 1] = True
    punctuation = (
        np.flatnonzero(((current == ord(",")) | (current == ord("."))) & is_split[2:-1])
        + 1
    )
    preceding_lower = text_bytes[punctuation - 1] | 0x20
    is_split[
        punctuation[(preceding_lower >= ord("a")) & (preceding_lower <= ord("z"))]
    ] = True
    return np.flatnonzero(is_split)
