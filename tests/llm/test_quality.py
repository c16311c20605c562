"""Test quality metrics against a Python reference implementation and filter decisions against labels."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from landbase.llm import jobs
from landbase.llm.quality import drop_low_quality, fit_bands, evaluate_quality
from landbase.llm.text_measures import MINHASH_BAND_COLUMNS, compute_text_metrics
from tests.llm.support import (
    documents,
    create_df,
    make_edge_case_rows,
    generate_prose,
    records,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import collect_by_key, rows

VOCABULARY = jobs.FERTILITY_VOCABULARY
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_text_in_script(first_code_point: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(chr(first_code_point + rng.randrange(24)) for _ in range(5))
        for _ in range(150)
    )


def test_metrics_match_reference_for_edge_case_rows(spark):
    boundary_text = "a b c d e " * 2 + " ".join(f"w{i}" for i in range(40))
    extra_texts = [
        "same\nsame\n \n \nsame \nsame\r\n#*$%&|<>!",
        boundary_text,
        boundary_text[:-4],
        "again " * 30,
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + list(enumerate(extra_texts, 60))),
        "kept",
        "band",
        "found",
    )
    results = records(evaluate_quality(docs, VOCABULARY))
    tokenizer = SentencePieceProcessor(model_proto=VOCABULARY.read())

    assert len(results) == len(make_edge_case_rows()) + len(extra_texts)
    for row in results:
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_expected_counts(
            row["text"]
        )
        assert row["band"] == "extra" and row["kept"] == (row["reason"] is None)
        assert not (row["base_failed"] and row["kept"])
        ids = tokenizer.encode(row["text"] or "")
        assert row["n_tokens"] == len(ids)
        if not ids:
            assert (
                row["chars_per_token"]
                is row["fallback_share"]
                is row["token_entropy"]
                is None
            )
            continue
        fallback_bytes = [
            int(tokenizer.id_to_piece(token)[3:5], 16)
            for token in ids
            if tokenizer.is_byte(token)
        ]
        assert row["fallback_share"] == sum(
            byte not in b" \t\n\v\f\r" for byte in fallback_bytes
        ) / len(ids)
        assert row["chars_per_token"] == len(row["text"]) / len(ids)
        if 1 < len(ids) <= 128:
            entropy = -sum(
                n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
            )
            assert row["token_entropy"] == pytest.approx(entropy / math.log2(len(ids)))
    assert [row["base_failed"] for row in results if row["doc_id"] == 61] == [False]
    assert [row["reason"] for row in results if row["doc_id"] == 62] == [
        "repeated_words"
    ]


def test_bands_are_fitted_per_language_or_script(spark):
    clean_rows = [(seed, generate_prose(seed, 200), "en") for seed in range(40)]
    clean_rows += [
        (100 + seed, generate_text_in_script(0x1200, seed), None) for seed in range(20)
    ]
    clean_rows += [
        (200 + seed, generate_text_in_script(0x430, seed), None) for seed in range(20)
    ]
    # Deliberately corrupted texts.
    low_quality_rows = [
        (300, generate_text_in_script(0x1200, 0), "en"),
        (
            301,
            "".join(
                char.upper() if i % 2 else char
                for i, char in enumerate(generate_prose(1, 200))
            ),
            "en",
        ),
        (302, generate_prose(2, 200).replace(" ", " and "), "en"),
        (303, generate_prose(3, 200).upper().replace(" ", "!! "), "en"),
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, lang string", clean_rows + low_quality_rows
    )
    results = collect_by_key(
        evaluate_quality(docs, VOCABULARY, keep_text=False), "doc_id"
    )
    reasons = {
        doc_id: row["reason"] for doc_id, row in results.items() if not row["kept"]
    }
    assert reasons.pop(303)
    assert reasons == {
        300: "byte_fallback",
        301: "chars_per_token",
        302: "token_entropy",
    }
    assert [results[doc_id]["script"] for doc_id in (0, 100, 200)] == [
        "Latin",
        "Ethiopic",
        "Cyrillic",
    ]

    low_quality_result = evaluate_quality(
        docs.where("doc_id = 301"), VOCABULARY, bands=fit_bands(docs, VOCABULARY)
    )
    assert rows(low_quality_result.select("reason")) == [("chars_per_token",)]


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_heavily_duplicated_texts_do_not_bias_bands(spark, ending):
    # Synthetic texts, with the low-quality ones deliberately corrupted. Each duplicate group is a third of the rows.
    texts = [
        (generate_prose(seed, 200), "en" if seed % 2 else "fr") for seed in range(290)
    ]
    texts += [
        (generate_prose(seed, 200).upper().replace(" ", "!! "), "en")
        for seed in range(290, 299)
    ]
    texts += [(generate_prose(901, 20), "fr")]
    duplicates = [
        (text + ending.format(i), lang) for text, lang in texts[-2:] for i in range(300)
    ]
    input_rows = [(doc_id, *row) for doc_id, row in enumerate(texts + duplicates)]
    docs = create_df(spark, "doc_id bigint, text string, lang string", input_rows)

    results = collect_by_key(
        evaluate_quality(docs, VOCABULARY, keep_text=False), "doc_id"
    )
    assert len(results) == 900
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == {
        *range(290, 299),
        *range(300, 600),
    }
    bands, baseline_bands = (
        rows(fit_bands(df, VOCABULARY)) for df in (docs, docs.where("doc_id < 300"))
    )
    for actual, expected in zip(bands, baseline_bands, strict=True):
        assert actual[1:] == pytest.approx(expected[1:], rel=0.01 if ending else 0)


def test_near_duplicates_share_minhash_bands_at_every_length(spark):
    words = [f"word{i}" for i in range(400)]
    docs = documents(spark, [(n, " ".join(words[:n])) for n in range(30, 400)])
    metrics = docs.select(
        compute_text_metrics(spark, VOCABULARY).alias("found")
    ).select("found.*")
    for shorter, longer in pairwise(records(metrics)):
        assert (
            sum(shorter[key] == longer[key] for key in MINHASH_BAND_COLUMNS)
            >= len(MINHASH_BAND_COLUMNS) / 2
        )


def test_filter_decisions_match_python_reference_bands(spark):
    def generate_noisy_text(seed: int) -> str:
        """Generate prose, corrupting every seventh text with an amount of noise that grows with the seed."""
        return generate_prose(seed, 100 + seed % 150).replace(
            " ", "!! ", seed // 3 * (seed % 7 == 0)
        )

    input_rows = [
        (seed, generate_noisy_text(seed), ["en", "fr", None][seed % 3])
        for seed in range(400)
    ]
    results = records(
        evaluate_quality(
            create_df(spark, "doc_id bigint, text string, lang string", input_rows),
            VOCABULARY,
        )
    )

    def compute_deviation(
        row: dict, metric: str, min_tolerance: float, is_relative: bool = False
    ) -> float:
        lang_values = [
            other[metric] for other in results if other["lang"] == row["lang"]
        ]
        q1, median, q3 = np.percentile(np.round(lang_values, 3), [25, 50, 75])
        tolerance = max(
            4 * min(median - q1, q3 - median) / 0.6745,
            min_tolerance * (median if is_relative else 1),
        )
        return (row[metric] - median) / (
            tolerance
            * math.sqrt((1 + 10 / len(lang_values)) * (1 + 100 / row["n_tokens"]))
        )

    for row in results:
        is_within_bands = (
            abs(compute_deviation(row, "chars_per_token", 0.15, True)) <= 1
            and compute_deviation(row, "fallback_share", 0.05) <= 1
        )
        assert row["kept"] == (
            is_within_bands and compute_deviation(row, "token_entropy", 0.033) >= -1
        )
    assert 0 < sum(not row["kept"] for row in results) < 58


def test_drop_low_quality_leaves_valid_rows_unchanged(spark):
    valid_rows = [
        (1, generate_prose(1, 80)),
        (1, generate_prose(1, 80)),
        (None, generate_prose(2, 80)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*valid_rows, (3, None), (4, "short")]),
        "kept",
        "document",
        "n_words",
    )
    assert rows(drop_low_quality(docs, VOCABULARY)) == rows(
        docs.where("length(text) > 10")
    )


def test_empty_input_returns_no_rows(spark):
    assert records(evaluate_quality(documents(spark, []), VOCABULARY)) == []


def test_job_agrees_with_held_out_labels(spark, large_zone):
    report = collect_by_key(jobs.build_quality_report(spark, large_zone), "doc_id")
    for row in read_table_rows(large_zone, "documents")[:1000]:
        assert tuple(
            report[row["doc_id"]][name] for name in COUNT_COLUMNS
        ) == compute_expected_counts(row["text"])
    labels = [
        row
        for row in read_table_rows(large_zone, "labels")
        if not report[row["doc_id"]]["base_failed"]
    ]
    confusion_matrix = Counter(
        (row["quality"], report[row["doc_id"]]["kept"]) for row in labels
    )
    assert confusion_matrix[1, True] >= 0.99 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.9 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )
