"""Text metrics used by the quality rules: word counts, repetition counts and tokeniser fertility."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from landbase.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    split_batches_by_bytes,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)
from landbase.llm.frames import SANITIZED_TEXT
from landbase.llm.vocabulary import Encoder, Vocabulary
from landbase.llm.words import Words

METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "script": "string",
    "n_tokens": "bigint",
    "chars_per_token": "double",
    "fallback_share": "double",
    "token_entropy": "double",
}
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5
ENTROPY_TOKENS = 128
MINHASH_BAND_COLUMNS = tuple(f"copy_key_{band}" for band in range(8))

# Unrelated long texts share many bigrams, while a one-word edit changes most longer shingles of a short text.
_SHINGLE_WORDS = 3
_MINHASHES_PER_BAND = 3
_PERMUTATION_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_ASCII_WHITESPACE = " \t\n\v\f\r"

# Inclusive code point ranges of the Unicode blocks that contain each script's letters.
_SCRIPT_RANGES = {
    "Latin": ((0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
}


def compute_text_metrics(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Return a struct column with the ``METRIC_TYPES`` and ``MINHASH_BAND_COLUMNS`` fields for ``text``.

    Words are split on ASCII whitespace.

    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a 5-gram that occurs more than once in the text.
    - ``script``: dominant script of the words' first characters, weighted by word length; 'Other' if
      none is recognised.
    - ``chars_per_token``: code points in the text per token.
    - ``fallback_share``: fraction of tokens that are byte-fallback tokens, other than whitespace bytes.
    - ``token_entropy``: token entropy over chunks of up to 128 tokens, normalised by the maximum
      possible for those chunks. Unlike whole-text entropy, it does not grow with text length.

    The last three are null for a text with no tokens. The band keys are MinHashes of three-word shingles.
    Exact duplicates match on every band, and near-duplicates are very likely to match on at least one.
    """
    get_encoder = vocabulary.on_executors(spark)
    fields = METRIC_TYPES | dict.fromkeys(MINHASH_BAND_COLUMNS, "bigint")

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        script_lookup = _build_script_lookup()
        fallback_ids = _get_fallback_token_ids(get_encoder())
        for texts in batches:
            results = []
            for sub_batch in split_batches_by_bytes([pa.record_batch({"text": texts})]):
                words = Words.of(sub_batch["text"])
                columns = {
                    **_compute_word_stats(sub_batch["text"], words),
                    "script": _detect_dominant_script(words, script_lookup),
                    **_compute_fertility_metrics(
                        *get_encoder().encode(sub_batch["text"]), words, fallback_ids
                    ),
                    **_compute_minhash_bands(words),
                }
                results.append(pa.record_batch(columns).to_struct_array())
            yield pa.concat_arrays(results)

    return measure(expr(SANITIZED_TEXT))


def _compute_word_stats(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    strings = texts.to_pylist()
    lines_per_text = [
        [line for line in text.split("\n") if line.strip(_ASCII_WHITESPACE)]
        for text in strings
    ]
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([words.chars == ord(symbol) for symbol in SYMBOLS])
    )
    return {
        "n_words": words.counts,
        "word_chars": _totals(words.ends - words.starts, words.bounds),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_bounds)),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        "n_repeat_words": _totals(_repeated_ngram_mask(words), words.bounds),
    }


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    hashes, ngram_starts, text_indices = words.ngrams(REPEAT_WORDS)
    hashes += text_indices.astype(np.uint64)
    order = np.argsort(hashes)
    ngram_counts = np.diff(find_run_offsets(hashes[order]))
    repeated_starts = ngram_starts[order[np.repeat(ngram_counts > 1, ngram_counts)]]
    mask = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WORDS):
        mask[repeated_starts + offset] = True
    return mask


def _compute_minhash_bands(words: Words) -> dict[str, np.ndarray]:
    # A text too short to form a shingle falls back to the sum of its word hashes.
    bands = {
        name: _totals(words.hashes.view(np.int64), words.bounds)
        for name in MINHASH_BAND_COLUMNS
    }
    hashes, _, text_indices = words.ngrams(_SHINGLE_WORDS)
    text_starts = find_run_offsets(text_indices)[:-1]
    for band in bands.values():
        band_hashes = np.zeros(len(text_starts), np.uint64)
        for _ in range(_MINHASHES_PER_BAND):
            hashes *= _PERMUTATION_MULTIPLIER
            band_hashes = splitmix64(
                band_hashes + np.minimum.reduceat(hashes, text_starts)
            )
        band[text_indices[text_starts]] = band_hashes.view(np.int64)
    return bands


def _build_script_lookup() -> np.ndarray:
    script_lookup = np.zeros(0x10000, np.int64)
    for script_id, blocks in enumerate(_SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            script_lookup[first : last + 1] = script_id
    return script_lookup


def _detect_dominant_script(words: Words, script_lookup: np.ndarray) -> pa.Array:
    names = pa.array(["Other", *_SCRIPT_RANGES])
    bins = parent_indices(words.bounds) * len(names) + script_lookup.take(
        words.chars[words.starts], mode="clip"
    )
    n_chars = np.bincount(
        bins, words.ends - words.starts, len(words.counts) * len(names)
    )
    n_chars[:: len(names)] = 0
    return names.take(n_chars.reshape(-1, len(names)).argmax(axis=1))


def _get_fallback_token_ids(encoder: Encoder) -> np.ndarray:
    ids = (
        encoder.id_of(f"<0x{byte:02X}>")
        for byte in range(256)
        if chr(byte) not in _ASCII_WHITESPACE
    )
    return np.array([token_id for token_id in ids if token_id is not None], np.int32)


def _compute_fertility_metrics(
    ids: np.ndarray, offsets: np.ndarray, words: Words, fallback_ids: np.ndarray
) -> dict:
    n_tokens = np.diff(offsets)

    def per_token(counts: np.ndarray) -> pa.Array:
        return pa.array(counts / np.maximum(n_tokens, 1), mask=n_tokens == 0)

    fallback_positions = np.flatnonzero(np.isin(ids, fallback_ids))
    return {
        "n_tokens": n_tokens,
        "chars_per_token": per_token(np.diff(words.text_bounds) - 1),
        "fallback_share": per_token(
            np.diff(np.searchsorted(fallback_positions, offsets))
        ),
        "token_entropy": pa.array(
            _compute_normalized_entropy(ids, n_tokens), mask=n_tokens == 0
        ),
    }


def _compute_normalized_entropy(ids: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return 1 - sum(c log c) / sum(n log n) per text, where c are the token counts in chunks of n tokens."""
    n_chunks = -(-n_tokens // ENTROPY_TOKENS)
    text_indices = parent_indices(sizes_to_offsets(n_chunks))
    chunk_sizes = (n_tokens[text_indices] + concat_ranges(0, n_chunks)) // n_chunks[
        text_indices
    ]
    chunk_token_keys = np.sort(
        parent_indices(sizes_to_offsets(chunk_sizes)) << 32 | ids
    )
    run_offsets = find_run_offsets(chunk_token_keys)
    repeated = np.flatnonzero(np.diff(run_offsets) > 1)
    counts = run_offsets[repeated + 1] - run_offsets[repeated]
    redundancy = np.bincount(
        text_indices[chunk_token_keys[run_offsets[repeated]] >> 32],
        counts * np.log2(counts),
        len(n_tokens),
    )
    max_entropy = np.bincount(
        text_indices, chunk_sizes * np.log2(chunk_sizes), len(n_tokens)
    )
    return 1 - redundancy / np.maximum(max_entropy, 1)


def _totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])
