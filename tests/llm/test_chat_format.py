"""Test reply tree formatting against a pure-Python tree traversal. All messages are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from landbase.llm import jobs
from landbase.llm.chat_format import (
    ChatTemplate,
    format_branches,
    format_in_parts,
    format_reply_trees,
)
from landbase.llm.reply_trees import select_best_branches, find_root_to_leaf_paths
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    generate_prose,
    records,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows

MESSAGES_SCHEMA = "tree_id string, message_id bigint, parent_id bigint, score double, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRANCHES_SCHEMA = "tree_id string, branch bigint, branch_score double, depth bigint, message_id bigint"
CUSTOM_TEMPLATE = ChatTemplate(
    begin="<|go|>",
    roles={"assistant": ("<|a|>", "<|end|>")},
    other=("<|who|>", "<|$1|>", "<|end|>"),
    train_on_end=True,
)


def make_message_trees() -> list[tuple]:
    """Generate wide, deep, star-shaped and single-message trees with random IDs and many tied scores."""
    rng, messages = random.Random(1), []
    for tree, size, lookback in (
        ("bush", 60, 60),
        (None, 70, 3),
        ("star", 30, None),
        ("alone", 1, 1),
    ):
        ids = rng.sample(range(1000), size)
        for n, message_id in enumerate(ids):
            parent = n and (
                ids[rng.randrange(max(n - lookback, 0), n)] if lookback else ids[0]
            )
            score = float(rng.randint(0, 2))
            role = rng.choice(["user", "assistant"])
            messages.append(
                (
                    tree,
                    message_id,
                    parent if n else None,
                    score,
                    role,
                    f"says {message_id}",
                )
            )
    return messages


def rank_branches_reference(messages: list[tuple], rank_by: str) -> dict:
    by_id = {m[:2]: m for m in messages}
    parent_keys = {(m[0], m[2]) for m in messages}
    paths = defaultdict(list)
    for tree, leaf in by_id.keys() - parent_keys:
        path = [by_id[tree, leaf]]
        while (tree, path[0][2]) in by_id:
            path.insert(0, by_id[tree, path[0][2]])
        score = sum(message[3] for message in path) / (
            len(path) if rank_by == "mean" else 1
        )
        paths[tree].append((-score, -len(path), leaf, path))
    return {
        tree: [(-score, path) for score, *_, path in sorted(tree_paths)]
        for tree, tree_paths in paths.items()
    }


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize(("n_branches", "rank_by"), [(2, "mean"), (None, "sum")])
def test_formats_top_ranked_branches_as_conversations(spark, n_branches, rank_by):
    role_formats = {"user": "[INST]{}[/INST]", "assistant": "[REPLY]{}</s>"}
    expected = [
        (
            tree,
            branch,
            score,
            "<s>" + "".join(role_formats[role].format(text) for *_, role, text in path),
        )
        for tree, paths in rank_branches_reference(
            make_message_trees(), rank_by
        ).items()
        for branch, (score, path) in enumerate(paths[:n_branches], 1)
    ]
    messages_df = with_conflicting_columns(
        create_df(spark, MESSAGES_SCHEMA, make_message_trees()),
        "above",
        "branch",
        "depth",
        "place",
    )
    assert_same_rows(
        format_reply_trees(messages_df, n_branches=n_branches, rank_by=rank_by).drop(
            "loss_spans"
        ),
        expected,
    )


def test_treats_orphans_as_roots_and_excludes_cycles(spark):
    edges = [
        *[
            (1, None, 1.0),
            (2, 1, None),
            (2, 1, None),
            (3, 2, float("nan")),
            (3, 9, 4.0),
        ],
        *[(10, 99, 2.0), (None, 10, 5.0)],
        *[(20, 21, 9.0), (21, 20, 9.0), (22, 21, 9.0), (30, 30, 9.0)],
    ]
    messages_df = create_df(
        spark, MESSAGES_SCHEMA, [("t", *edge, None, None) for edge in edges]
    )
    assert rows(find_root_to_leaf_paths(messages_df)) == [
        ("t", 10, 1, 2.0),
        ("t", 3, 3, 5.0),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_text_cannot_inject_turns_and_loss_mask_covers_assistant_replies(
    spark, template
):
    rng = random.Random(2)
    fragments = [
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "INST]",
        "[/INST]",
        "[SAYS]",
        "</s>",
        "<|end|>",
        "|$1|>",
        "<|a|>",
    ]
    fragments += ["\N{ZERO WIDTH NO-BREAK SPACE}", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(3, 50_000),
        *("".join(rng.choices(fragments, k=5)) for _ in range(600)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "tool [SAYS] <|$1|>"]
    messages = [
        ("t", n, None, None, rng.choice(roles), text) for n, text in enumerate(texts)
    ]
    branch_df = create_df(
        spark, BRANCHES_SCHEMA, [("t", 1, 0.0, n, n) for n in range(len(texts))]
    )
    formatted_df = format_branches(
        create_df(spark, MESSAGES_SCHEMA, messages), branch_df, template
    )
    (chat,) = records(
        formatted_df.withColumns(
            {"turns": template.turns(), "trained": template.masked_texts()}
        )
    )

    assert chat["turns"] == [
        {"role": role or "", "text": text or ""} for *_, role, text in messages
    ]
    start_marker, end_marker = template.roles["assistant"]
    replies = [
        (text or "") + end_marker * template.train_on_end
        for *_, role, text in messages
        if role == "assistant"
    ]
    assert chat["trained"] == replies and chat["formatted"].count(start_marker) == len(
        replies
    )
    assert all(
        chat["formatted"].endswith(start_marker, 0, span["start"])
        for span in chat["loss_spans"]
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_splits_long_conversation_at_turn_boundaries_without_losing_turns(spark):
    turns = [
        (n, ["user", "assistant"][n % 2], text)
        for n, text in enumerate([*EDGE_CASE_TEXTS[:9], generate_prose(1, 300)] * 4)
    ]
    turns += [(40, "assistant", "again")] * 30
    branch_rows = [
        (None, branch, 0.0, n, n)
        for branch, length in ((1, 41), (2, 3))
        for n in range(length)
    ]
    expected = defaultdict(list)
    for branch, branch_turns in ((1, turns), (2, turns[:3])):
        n_chars = 0
        for _, role, text in branch_turns:
            expected[branch, n_chars // 100].append({"role": role, "text": text or ""})
            n_chars += len(text or "") + len(
                "[INST][/INST]" if role == "user" else "[REPLY]</s>"
            )

    template = ChatTemplate()
    messages_df = create_df(
        spark,
        MESSAGES_SCHEMA,
        [(None, n, None, None, role, text) for n, role, text in turns[::-1]],
    )
    parts_df = format_in_parts(
        with_conflicting_columns(messages_df, "part", "copy"),
        create_df(spark, BRANCHES_SCHEMA, branch_rows),
        100,
    )
    actual = records(
        parts_df.withColumns(
            {"turns": template.turns(), "trained": template.masked_texts()}
        )
    )
    assert sorted(
        ((part["branch"], part["part"]), part["turns"]) for part in actual
    ) == sorted(expected.items())
    assert all(
        part["trained"]
        == [t["text"] for t in part["turns"] if t["role"] == "assistant"]
        for part in actual
    )
    assert "Python" not in get_physical_plan(parts_df)


def test_report_preserves_all_rows_in_turn_order(spark):
    conversations = {
        1: [
            (-5, "system", "be brief"),
            *[(3, "assistant", "b")] * 2,
            (3, "user", "a"),
            (None, None, None),
        ],
        None: [(7, "user", "no answer")],
        2: [
            (turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(20)
        ],
    }
    turns = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in conv_turns
    ][::-1]
    report = jobs.build_chat_report(
        with_conflicting_columns(
            create_df(spark, TURNS_SCHEMA, turns), "tree_id", "score"
        )
    )
    assert (
        "Python" not in get_physical_plan(report)
        and get_physical_plan(report).count("Exchange") == 1
    )

    def build_expected_row(conv_id: int | None, conv_turns: list[tuple]) -> tuple:
        serialized_turns = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        assistant_text = "".join(
            text for _, role, text in conv_turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_turns, assistant_text)
        ]
        return conv_id, len(conv_turns), digests[0], len(assistant_text), digests[1]

    assert_same_rows(
        report.drop("formatted_chars"),
        [build_expected_row(*chat) for chat in conversations.items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert records(format_reply_trees(create_df(spark, MESSAGES_SCHEMA, []))) == []
    assert (
        records(
            format_in_parts(
                create_df(spark, MESSAGES_SCHEMA, []),
                create_df(spark, BRANCHES_SCHEMA, []),
                10,
            )
        )
        == []
    )
    assert records(jobs.build_chat_report(create_df(spark, TURNS_SCHEMA, []))) == []


def test_rejects_ambiguous_templates_and_invalid_branch_count(spark):
    for options in (
        {"begin": "[INST]"},
        {"begin": "<<s>"},
        {"begin": "<\\s>"},
        {"roles": {}},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**options)
    with pytest.raises(ValueError):
        select_best_branches(create_df(spark, MESSAGES_SCHEMA, []), n_branches=0)
