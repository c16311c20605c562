"""Test the periodic run scan against a brute-force search over all periods, using synthetic repetitive texts."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landbase.llm import jobs
from landbase.llm.periodic_runs import RepetitionConfig, find_periodic_runs, scan_runs
from tests.llm.runs_by_definition import find_all_runs, build_expected_report_row
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    records,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows


def repeat_to_length(words: list, length: int) -> list:
    return (words * (length // len(words) + 1))[:length]


def make_fibonacci_word(min_length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


def nested(parts: st.SearchStrategy) -> st.SearchStrategy:
    concatenated = st.lists(parts, min_size=1, max_size=3).map(
        lambda lists: sum(lists, [])
    )
    return st.builds(
        lambda words, repeats: repeat_to_length(
            words, min(int(repeats * len(words)), 1500)
        ),
        concatenated,
        st.floats(1, 6),
    )


PERIODIC_SEQUENCE_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=40), nested, max_leaves=8
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(PERIODIC_SEQUENCE_STRATEGY, max_size=3),
    st.integers(3, 30),
    st.integers(3, 4),
)
def test_scan_runs_matches_brute_force_search(parts, min_words, min_repeats):
    words = sum(parts, [])
    runs = list(
        scan_runs(np.array(words, np.int32), RepetitionConfig(min_words, min_repeats))
    )
    assert sorted(runs) == sorted(find_all_runs(words, min_words, min_repeats))
    assert [run.start + run.length for run in runs] == sorted(
        run.start + run.length for run in runs
    )


def test_report_handles_edge_case_rows_nested_runs_and_boundary_lengths(spark):
    periods = (1, 7, 8, 9, 63, 64, 65, 127, 128, 129, 256, 700)
    sequences = [
        ["in", *repeat_to_length(list(range(p)), max(24, 3 * p) - shortfall), "out"]
        for p in periods
        for shortfall in (0, 1)
    ]
    sequences += [
        make_fibonacci_word(2500),
        [n.bit_count() % 2 for n in range(4096)],
        repeat_to_length([0] * 200 + [1], 900),
    ]
    sequences += [[0] * 30 + [1] * 30, [0] * 13, [0] * 13, [0] * 30, [0] * 30]
    rows = [
        *make_edge_case_rows(),
        *((100 + n, " ".join(map(str, words))) for n, words in enumerate(sequences)),
    ]
    report = jobs.build_repetition_report(documents(spark, rows).coalesce(1))
    assert (
        "Exchange" not in get_physical_plan(report)
        and get_physical_plan(report).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        report,
        [build_expected_report_row(doc_id, words_of(text)) for doc_id, text in rows],
    )


def test_collapsing_preserves_whitespace_and_non_repetitive_texts(spark):
    texts = [
        "Title\n\n" + "buy  café\tnow\n" * 9 + "The end. ",
        generate_prose(1, 500),
        None,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "runs", "found")
    scanned = find_periodic_runs(docs)
    assert scanned.columns == [*docs.columns, "collapsed"]
    assert [
        (row["text"], row["found"], row["runs"], row["collapsed"])
        for row in records(scanned)
    ] == [
        (
            texts[0],
            "extra",
            [{"start": 1, "length": 27, "period": 3}],
            "Title\n\nbuy  café\tnow\nThe end. ",
        ),
        (texts[1], "extra", [], texts[1]),
        (None, "extra", [], ""),
    ]


def test_very_long_runs_do_not_take_quadratic_time(spark):
    long_text = generate_prose(2, 100_000)
    results = records(
        find_periodic_runs(
            documents(spark, [(1, "no " * 200_000), (2, f"{long_text} " * 3)])
        )
    )
    assert [(row["runs"], row["collapsed"]) for row in results] == [
        ([{"start": 0, "length": 200_000, "period": 1}], "no "),
        ([{"start": 0, "length": 300_000, "period": 100_000}], f"{long_text} "),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_returns_no_runs(spark, rows):
    assert [
        row["runs"] for row in records(find_periodic_runs(documents(spark, rows)))
    ] == [[]] * len(rows)
