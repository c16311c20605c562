"""Test licence detection on known wordings and compare the pruned search with brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landbase.llm import jobs
from landbase.llm.licence_scan import TemplateIndex, find_licences
from landbase.llm.licence_templates import COMMON_TEMPLATES, LicenceTemplate
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    records,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_by_key

CATALOGUE = TemplateIndex(COMMON_TEMPLATES, 0.87)


def detect_licences(text: str) -> list[str]:
    return [match["licence"] for match in CATALOGUE.matches(pa.array([text]))[0]]


def get_full_licence_text(licence: str) -> str:
    return max(
        (template.text for template in COMMON_TEMPLATES if template.licence == licence),
        key=len,
    )


def test_detects_every_template_embedded_in_prose():
    for template in COMMON_TEMPLATES:
        assert detect_licences(
            f"{generate_prose(1, 50)} {template.text} {generate_prose(2, 50)}"
        ) == [template.licence]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("# " + get_full_licence_text("MIT").upper().replace("\n", "\n# "), ["MIT"]),
        (
            get_full_licence_text("BSD-3-Clause").replace(
                "the copyright holder", "Example Widgets Ltd"
            ),
            ["BSD-3-Clause"],
        ),
        (
            get_full_licence_text("GPL-2.0").replace("This program", "Widget"),
            ["GPL-2.0"],
        ),
        (get_full_licence_text("MIT")[:400], []),
        (
            "“Distributed under the MIT licence” — or licensed under CC BY-SA 4.0",
            ["MIT", "CC-BY-SA-4.0"],
        ),
        ("She was licensed under the old rules, and reserved all rights.", []),
        ("Licensed under the Example License, Version 2.0.", []),
        (
            "This software is distributed under the terms of the Acme Commercial Agreement.",
            [],
        ),
        ("Licensed under the terms of the Business Source License", []),
        ("The grant is available under the terms of the contract.", []),
        (
            "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License",
            ["CC-BY-SA-4.0"],
        ),
        (get_full_licence_text("LGPL-3.0")[300:], ["LGPL-3.0"]),
        (get_full_licence_text("CC0-1.0")[600:], ["CC0-1.0"]),
    ],
)
def test_classifies_wording_variants(text, expected):
    assert detect_licences(text) == expected


def test_notice_does_not_match_when_name_or_version_differs():
    for licence, _, text, name_phrase in (
        template for template in COMMON_TEMPLATES if template.naming
    ):
        assert detect_licences(text.replace(name_phrase, "the Example Agreement")) == []
        assert licence not in detect_licences(re.sub(r"\w+\W*$", "9", text))


def test_job_matches_brute_force_search(spark, tmp_path):
    def count_bigrams(text: str) -> Counter:
        return Counter(
            pairwise(
                {"a": "the"}.get(word, word)
                for word in re.findall(r"[^\W_]+", text.lower())
            )
        )

    notices = [
        (t.licence, count_bigrams(t.text), count_bigrams(t.naming))
        for t in COMMON_TEMPLATES
        if t.naming
    ]

    def find_expected_spans(text: str) -> str:
        candidates, selected = [], []
        for first, last in combinations(re.finditer(r"[^\W_]+", text), 2):
            passage_bigrams = count_bigrams(text[first.start() : last.end()])
            for notice_index, (licence, template_bigrams, name_bigrams) in enumerate(
                notices
            ):
                if name_bigrams.keys() <= passage_bigrams.keys():
                    overlap = (passage_bigrams & template_bigrams).total()
                    total_size = passage_bigrams.total() + template_bigrams.total()
                    if 2 * overlap >= 0.87 * total_size:
                        candidates.append(
                            (
                                total_size - 3 * overlap,
                                first.start(),
                                last.end(),
                                notice_index,
                                licence,
                            )
                        )
        for _, start, end, _, licence in sorted(candidates):
            if all(end <= span[0] or start >= span[1] for span in selected):
                selected.append((start, end, licence))
        return ",".join(
            f"{licence}:{start}:{end}" for start, end, licence in sorted(selected)
        )

    rng = random.Random(1)
    notice_texts = [template.text for template in COMMON_TEMPLATES if template.naming]
    notice_pairs = (
        " ".join(rng.choices(notice_texts, k=2)).split() for _ in range(120)
    )
    texts = [
        " ".join(rng.choices([word, "", "other"], [30, 1, 1])[0] for word in words)
        for words in notice_pairs
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        jobs.build_licence_report(spark, str(tmp_path)).select("doc_id", "spans"),
        enumerate(map(find_expected_spans, texts)),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", min_size=2, max_size=9),
    st.text("abcx", max_size=22),
    st.sampled_from([0.5, 0.75, 1.0]),
)
def test_length_pruning_preserves_best_match(template, text, min_dice):
    def score_passage(passage: str) -> tuple[int, float]:
        overlap = (Counter(pairwise(passage)) & Counter(pairwise(template))).total()
        total_size = len(passage) + len(template) - 2
        return 3 * overlap - total_size, 2 * overlap / total_size

    passage_scores = [
        score_passage(text[first : last + 1])
        for first, last in combinations(range(len(text)), 2)
    ]
    best_score = max(
        (score for score, dice in passage_scores if dice >= min_dice), default=None
    )
    matches = TemplateIndex(
        [LicenceTemplate("L", "c", " ".join(template))], min_dice
    ).matches(pa.array([" ".join(text)]))[0]
    match_scores = [
        score_passage(text[match["start"] // 2 : match["end"] // 2 + 1])
        for match in matches
    ]
    assert [dice for _, dice in match_scores] == [match["dice"] for match in matches]
    assert max((score for score, _ in match_scores), default=None) == best_score


def test_finds_spans_in_edge_case_rows(spark):
    notices = [
        (60, f"İ😀 {generate_prose(1, 60_000)}\nAll rights reserved."),
        *[(61, "All rights reserved. " * 500)] * 2,
    ]
    scanned = find_licences(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows() + notices), "licences"
        )
    )
    results = records(scanned)
    passage_counts = Counter(
        (row["doc_id"], row["text"][m["start"] : m["end"]])
        for row in results
        for m in row["licences"]
    )
    assert passage_counts == {
        (60, "All rights reserved"): 1,
        (61, "All rights reserved"): 1_000,
    }
    assert len(results) == len(
        make_edge_case_rows()
    ) + 3 and "Exchange" not in get_physical_plan(scanned)


def test_empty_input_or_template_list_returns_no_matches(spark):
    assert records(find_licences(documents(spark, []))) == []
    assert TemplateIndex([], 0.9).matches(pa.array(["All rights reserved"])) == [[]]


def test_job_detects_notices_in_sample_corpus(spark, large_zone):
    licence_by_notice = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    report = collect_by_key(jobs.build_licence_report(spark, large_zone), "doc_id")
    for row in read_table_rows(large_zone, "documents"):
        expected = next(
            (
                licence
                for notice, licence in licence_by_notice.items()
                if notice in row["text"]
            ),
            None,
        )
        assert report[row["doc_id"]]["licence"] == expected
