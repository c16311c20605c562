"""Test fill-in-the-middle and ``BoundarySet`` against list-based reference implementations."""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from landbase.llm import jobs, sql
from landbase.llm.boundary_set import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from landbase.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from tests.llm.support import (
    run_duckdb_sql,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    records,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}
RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def infill_reference(doc_id: int | None, text: str, config: InfillingConfig) -> tuple:
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(
        f"{config.seed}:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= config.rate_percent:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < config.spm_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def test_rank_and_select_match_reference_for_all_container_types():
    rng = np.random.default_rng(1)
    chunks = [
        rng.random(CHUNK_SIZE) < density
        for density in (0, 0.01, 0.5, 0, 1, 0.999, 0.07)
    ] + [np.ones(5, bool)]
    boundaries = BoundarySet(chunks)
    members = np.flatnonzero(np.concatenate(chunks))
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
        RunContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types
    assert np.array_equal(boundaries.select(np.arange(len(boundaries))), members)
    offsets = np.arange(9 * CHUNK_SIZE)
    assert np.array_equal(boundaries.rank(offsets), np.searchsorted(members, offsets))
    assert BoundarySet([]).rank(offsets[:2]).tolist() == [0, 0]


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_infilling_matches_reference_and_round_trips(spark, unit):
    edge_case_texts = [
        "has <M> inside",
        "<P\n>S<\n<<M",
        "\n\n\n",
        "end\n",
        "x" * CHUNK_SIZE,
        "é\n" * CHUNK_SIZE,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(edge_case_texts * 3, 100),
        *((n, generate_prose(n, n % 90)) for n in range(200, 400)),
    ]
    config = InfillingConfig(unit, rate_percent=80, spm_percent=30, seed=3)
    docs_df = with_conflicting_columns(
        documents(spark, rows), "form", "cuts", "digest", "prefix"
    ).repartition(2)
    result_df = fill_in_middle(docs_df, config)
    assert result_df.columns == [
        *docs_df.columns,
        *(name for name in RESULT_COLUMNS if name != "form"),
    ]
    expected = [
        (doc_id, *infill_reference(doc_id, text or "", config), text or "", "extra")
        for doc_id, text in rows
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"} and 0 in {
        row[4] for row in expected
    }
    assert_same_rows(
        result_df.select("doc_id", *RESULT_COLUMNS, restore_text(config), "prefix"),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    result_df = fill_in_middle(documents(spark, rows))
    assert [(row["form"], row["output"]) for row in records(result_df)] == [
        ("plain", "")
    ] * len(rows)


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "page"},
        {"rate_percent": 101},
        {"suffix_marker": "<P>"},
        {"middle_marker": "##"},
    ],
)
def test_rejects_invalid_or_irreversible_config(options):
    with pytest.raises(ValueError):
        InfillingConfig(**options)


def test_report_matches_reference_sql_without_shuffle(spark, sample_zone):
    report = jobs.infilling_report(spark, sample_zone)
    assert (
        "Exchange" not in get_physical_plan(report)
        and get_physical_plan(report).count("ArrowEvalPython") == 1
    )
    stored_documents = pq.read_table(Path(sample_zone, "documents.parquet"))
    assert_same_rows(
        report, run_duckdb_sql(sql.load_statement("infilling_report"), stored_documents)
    )
