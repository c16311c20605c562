"""Test point-in-time URL block/allow list matching against hand-written cases and a changelog replay."""

from __future__ import annotations

import random
import re
from datetime import UTC, datetime, timedelta

from landbase.llm.url_lists import (
    flag_blocked_captures,
    get_invalid_entries,
    build_validity_intervals,
)
from landbase.operators.skew import BROADCAST_BYTES_SETTING
from tests.llm.support import (
    create_df,
    get_physical_plan,
    records,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows
from tests.support.settings import spark_settings

LOG_SCHEMA = "list_name string, verdict string, pattern string, action string, dated_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def timestamp_at_day(day_offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


INVALID_ENTRIES = [
    ("spam", "block", None, "add", timestamp_at_day(0)),
    ("spam", "block", "/path", "add", timestamp_at_day(0)),
    ("spam", "block", "a.example", "add", None),
    ("spam", None, "a.example", "add", timestamp_at_day(0)),
    ("spam", "block", "a.example", "drop", timestamp_at_day(0)),
]
ENTRIES = [
    ("spam", "block", "bad.example", "remove", timestamp_at_day(5)),
    ("spam", "block", "*.Bad.Example.", "add", timestamp_at_day(10)),
    ("spam", "block", "bad.example", "add", timestamp_at_day(10)),
    ("spam", "block", "https://bad.example/", "add", timestamp_at_day(15)),
    ("spam", "block", "bad.example", "remove", timestamp_at_day(20)),
    ("spam", "block", "bad.example", "remove", timestamp_at_day(30)),
    ("spam", "block", "bad.example", "add", timestamp_at_day(30)),
    (None, "allow", "bad.example/docs", "add", timestamp_at_day(12)),
    ("legal", "block", "bad.example/docs", "add", timestamp_at_day(0)),
    *INVALID_ENTRIES,
]


def test_builds_validity_intervals_from_changelog(spark):
    changelog_df = create_df(spark, LOG_SCHEMA, ENTRIES)
    intervals = records(
        build_validity_intervals(changelog_df).select(
            "list_name", "pattern", "valid_from", "valid_to"
        )
    )
    assert {tuple(row.values()) for row in intervals} == {
        ("spam", "bad.example", timestamp_at_day(10), timestamp_at_day(20)),
        ("spam", "bad.example", timestamp_at_day(30), None),
        (None, "bad.example/docs", timestamp_at_day(12), None),
        ("legal", "bad.example/docs", timestamp_at_day(0), None),
    }
    assert len(intervals) == 4 and get_invalid_entries(changelog_df).count() == len(
        INVALID_ENTRIES
    )


def test_flags_captures_blocked_at_fetch_time(spark):
    cases = [
        ("http://bad.example/", timestamp_at_day(9.999), False, 0, None),
        ("http://bad.example/", timestamp_at_day(10), True, 1, "bad.example"),
        ("http://bad.example/", timestamp_at_day(10), True, 1, "bad.example"),
        ("http://bad.example/", timestamp_at_day(20), False, 0, None),
        ("http://bad.example/", None, True, 1, "bad.example"),
        (
            "HTTPS://me@WWW.BAD.example.:8080?q=/docs",
            timestamp_at_day(11),
            True,
            1,
            "bad.example",
        ),
        ("http://notbad.example/bad.example", timestamp_at_day(11), False, 0, None),
        ("http://bad.example@good.example/", timestamp_at_day(11), False, 0, None),
        ("bad.example/docs/a#top", timestamp_at_day(11), True, 2, "bad.example/docs"),
        ("bad.example//docs/", timestamp_at_day(12), False, 3, "bad.example/docs"),
        ("bad.example/docs2", timestamp_at_day(12), True, 1, "bad.example"),
        (
            "a." * 5_000 + "bad.example" + "/docs" * 20_000,
            timestamp_at_day(40),
            False,
            3,
            "bad.example/docs",
        ),
        ("", timestamp_at_day(11), False, 0, None),
        ("::: not a URL", timestamp_at_day(11), False, 0, None),
        (None, None, False, 0, None),
    ]
    captures_df = with_conflicting_columns(
        create_df(spark, CAPTURES_SCHEMA, [case[:2] for case in cases]),
        "pattern",
        "instant",
        "entry",
    )
    flagged_df = flag_blocked_captures(
        captures_df, create_df(spark, LOG_SCHEMA, ENTRIES)
    )
    actual_df = flagged_df.select("url", "blocked", "n_entries", "pattern", "instant")
    assert_same_rows(
        actual_df, [(url, *expected, "extra") for url, _, *expected in cases]
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(flagged_df)
    )


def test_matches_changelog_replay_with_skewed_patterns(spark, tiny_tasks):
    rng = random.Random(1)
    patterns = ["hot.example"] * 6 + [
        "example",
        "a.hot.example",
        "hot.example/x",
        "hot.example/x/y",
        "b.example",
    ]

    def random_timestamp() -> datetime:
        return timestamp_at_day(rng.randint(-40, 40) * rng.choice([1e-9, 1e-3, 1, 600]))

    url_lists = [("one", "block"), ("two", "block"), ("fine", "allow")]
    changelog = [
        (
            *rng.choice(url_lists),
            rng.choice(patterns),
            rng.choice(["add", "remove"]),
            random_timestamp(),
        )
        for _ in range(150)
    ]
    captures = [
        (rng.choice(patterns) + rng.choice(["", "/x", "/z"]), random_timestamp())
        for _ in range(400)
    ]

    def replay_changelog(url: str, fetched_at: datetime) -> tuple:
        entry_states = {}
        for *entry, action, dated_at in sorted(
            changelog, key=lambda row: (row[4], row[3] == "add")
        ):
            (host, _, path), (domain, _, prefix) = f"{url}/".partition(
                "/"
            ), f"{entry[2]}/".partition("/")
            if (
                dated_at <= fetched_at
                and f".{host}".endswith(f".{domain}")
                and path.startswith(prefix)
            ):
                entry_states[
                    -domain.count("."), -prefix.count("/"), entry[1], entry[0], entry[2]
                ] = (action == "add")
        active = sorted(entry for entry, is_active in entry_states.items() if is_active)
        return (
            (url, active[0][2] == "block", len(active), *active[0][3:])
            if active
            else (url, False, 0, None, None)
        )

    with spark_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        flagged_df = flag_blocked_captures(
            create_df(spark, CAPTURES_SCHEMA, captures),
            create_df(spark, LOG_SCHEMA, changelog),
        )
    actual_df = flagged_df.select("url", "blocked", "n_entries", "list_name", "pattern")
    assert_same_rows(actual_df, [replay_changelog(*capture) for capture in captures])


def test_handles_empty_inputs(spark):
    single_capture_df = create_df(
        spark, CAPTURES_SCHEMA, [("http://bad.example", timestamp_at_day(11))]
    )
    assert rows(
        flag_blocked_captures(
            single_capture_df, create_df(spark, LOG_SCHEMA, [])
        ).select("blocked")
    ) == [(False,)]
    assert (
        rows(
            flag_blocked_captures(
                create_df(spark, CAPTURES_SCHEMA, []),
                create_df(spark, LOG_SCHEMA, ENTRIES),
            )
        )
        == []
    )
