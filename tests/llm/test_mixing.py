"""Test per-source targets, scheduling and block layout for data mixtures."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from landbase.llm import jobs
from landbase.llm.mixing import Mixture, MixtureConfig
from landbase.operators.skew import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from tests.llm.support import (
    create_df,
    make_edge_case_rows,
    get_physical_plan,
    records,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import collect_by_key, rows
from tests.support.settings import spark_settings

TEXTS_SCHEMA = "doc_id bigint, text string, source string"
SIZES_SCHEMA = "doc_id bigint, source string, n_tokens bigint"
RECIPE = MixtureConfig(
    {"hot": 1, "books": 6, None: 3, "tiny": 2},
    total_share=1.2,
    max_epochs=3,
    block_size=50,
)


def make_token_count_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["hot"] * 300 + ["books"] * 150 + [None] * 100 + ["unwanted"] * 20 + ["tiny"]
    )
    return [
        (doc_id, source, rng.choice([0, 3, 40, 50, 170]))
        for doc_id, source in enumerate(sources)
    ]


def compute_reference_targets(
    sizes: dict, weights: dict, total_budget: float, max_epochs: int
) -> dict:
    targets = {source: 0 for source in sizes if not weights.get(source)}
    while remaining_sources := [source for source in sizes if source not in targets]:
        budget_per_weight = (total_budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_targets = {
            s: max_epochs * sizes[s]
            for s in remaining_sources
            if budget_per_weight * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped_targets or {
            source: budget_per_weight * weights[source] for source in remaining_sources
        }
    return targets


def assert_mix_meets_targets(
    allocations: list[dict], weights: dict, total_share: float, max_epochs: int
) -> None:
    sizes, allocated_sizes = Counter(), Counter()
    for row in allocations:
        sizes[row["source"]] += row["size"]
        allocated_sizes[row["source"]] += row["taken"]
    targets = compute_reference_targets(
        sizes, weights, total_share * sizes.total(), max_epochs
    )
    for row in allocations:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(allocated_sizes[row["source"]] - row["target"]) <= 0.5
        epochs = allocated_sizes[row["source"]] / max(row["source_size"], 1)
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= math.ceil(epochs) * row["size"]
        )


@pytest.fixture(scope="module")
def mixture(spark) -> Mixture:
    return Mixture.of(
        create_df(spark, SIZES_SCHEMA, make_token_count_rows()), RECIPE, size="n_tokens"
    )


def test_source_allocations_meet_targets(mixture):
    assert_mix_meets_targets(records(mixture.taken()), RECIPE.weights, 1.2, 3)
    assert not {"Python", "Arrow", "Cartesian"} & set(
        get_physical_plan(mixture.taken()).split()
    )


def test_slots_follow_van_der_corput_sequence_with_equal_block_sizes(mixture):
    slots = defaultdict(list)
    for piece in sorted(
        records(mixture.pieces), key=lambda piece: (piece["slot"], piece["offset"])
    ):
        assert piece["offset"] == sum(
            previous["length"] for previous in slots[piece["slot"]]
        )
        slots[piece["slot"]].append(piece)
    assert list(slots) == list(range(len(slots)))
    schedule = [pieces[0]["source"] for pieces in slots.values()]
    last_slots = {source: slot for slot, source in enumerate(schedule)}.values()
    assert all(
        sum(p["length"] for p in slots[slot]) == 50
        for slot in slots
        if slot not in last_slots
    )

    source_by_point = sorted(schedule, key=lambda source: (source is None, source))
    n_bits = (len(schedule) - 1).bit_length()
    points = (int(f"{i:0{n_bits}b}"[::-1], 2) for i in range(2**n_bits))
    assert schedule == [
        source_by_point[point] for point in points if point < len(schedule)
    ]
    for source, n_slots in Counter(schedule).items():
        discrepancies = (
            schedule[:end].count(source) - end * n_slots / len(schedule)
            for end in range(len(schedule))
        )
        assert max(map(abs, discrepancies)) < 4


def test_documents_follow_mixture_order_deterministically(spark, mixture):
    mixed = records(mixture.documents())
    copy_counts = Counter(row["doc_id"] for row in mixed)
    for row in records(mixture.taken()):
        assert copy_counts[row["doc_id"]] == math.floor(
            row["taken"] / max(row["size"], 1) + 0.5
        )
    assert {row["source"] for row in mixed[:30]} >= {"hot", "books", None}
    with spark_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        rerun = Mixture.of(
            create_df(spark, SIZES_SCHEMA, make_token_count_rows()[::-1]).repartition(
                5
            ),
            RECIPE,
            size="n_tokens",
        )
        assert records(rerun.documents()) == mixed


@pytest.mark.parametrize("rows_per_task", ["50", "1000"])
def test_duplicate_rows_are_interleaved_with_other_rows(spark, rows_per_task):
    input_rows = [(None, "web", 10)] * 200 + [
        (doc_id, "web", 10) for doc_id in range(400)
    ]
    docs = create_df(spark, SIZES_SCHEMA, input_rows)
    config = MixtureConfig({"web": 1}, total_share=0.5, block_size=50)
    with spark_settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        mixed, rerun = (
            records(Mixture.of(df, config, "n_tokens").documents())
            for df in (docs, docs.repartition(5))
        )
    assert len(mixed) == 300 and rerun == mixed
    for start in (0, 100, 200):
        assert (
            15 < sum(row["doc_id"] is None for row in mixed[start : start + 100]) < 50
        )


def test_handles_more_sources_than_rows_per_task(spark):
    hosts = [*(f"host{i:03d}" for i in range(299)), None]
    docs = create_df(
        spark,
        SIZES_SCHEMA,
        [(n, hosts[n % 300], 2 ** (n % 300 % 11)) for n in range(600)],
    )
    with spark_settings(spark, {ROWS_PER_TASK_SETTING: "50"}):
        mixture = Mixture.of(
            docs,
            MixtureConfig((5, 0.1, 1), total_share=1.9, max_epochs=2, block_size=500),
            "n_tokens",
        )
    weights = {host: (5, 0.1, 1)[i % 3] for i, host in enumerate(hosts)}
    assert_mix_meets_targets(records(mixture.taken()), weights, 1.9, 2)
    sources = sorted(records(mixture.sources), key=lambda row: row["source_no"])
    assert [row["source"] for row in sources] == hosts
    assert [row["first_point"] for row in sources] == [
        0,
        *(row["end_point"] for row in sources[:-1]),
    ]


def test_mixes_edge_case_rows(spark):
    sources = ["b", "É", None, "a"]
    input_rows = [
        (*row, sources[i % 4]) for i, row in enumerate(make_edge_case_rows())
    ] + [(99, None, "Z")] * 2
    docs = with_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, input_rows),
        "size",
        "draw",
        "row_id",
        "weight",
        "epoch",
    )
    allocations = records(Mixture.of(docs, jobs.TRAINING_RECIPE).taken())
    assert len(allocations) == len(input_rows)
    assert all(
        row["size"] == len(words_of(row["text"])) and row["weight"] == "extra"
        for row in allocations
    )
    assert_mix_meets_targets(
        allocations, {"Z": 5, "a": 2, "b": 1, "É": 5, None: 2}, 1.5, 2
    )


@pytest.mark.parametrize("given_rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_returns_empty_mixture(spark, given_rows):
    mixture = Mixture.of(
        create_df(spark, TEXTS_SCHEMA, given_rows), jobs.TRAINING_RECIPE
    )
    assert rows(mixture.taken()) == [(*row, 0, 0, 0.0, 0) for row in given_rows]
    assert rows(mixture.documents()) == []


def test_job_mixes_sample_corpus(spark, sample_zone):
    docs = read_table_rows(sample_zone, "documents")
    allocations = collect_by_key(jobs.build_source_mix(spark, sample_zone), "doc_id")
    assert {doc_id: row["size"] for doc_id, row in allocations.items()} == {
        row["doc_id"]: len(words_of(row["text"])) for row in docs
    }
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted({r["source"] for r in docs}))
    }
    assert_mix_meets_targets(list(allocations.values()), weights, 1.5, 2)


def test_config_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"a": -1})
