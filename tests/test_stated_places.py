"""Test stated place validation on synthetic grids: shuffle size and voting on edges shared by many parcels."""

from __future__ import annotations

from collections import Counter

from landbase.plans import shapes
from tests.support.compare import assert_same_rows
from tests.support.tables import make_rows, make_rectangle, write_tables
from tests.support.traffic import measure_shuffle_bytes


def test_grid_validation_shuffles_few_bytes_per_parcel(spark, tmp_path):
    squares = [
        (f"{x}/{y}", [[make_rectangle(x, y, 1, 1)]], f"P{x // 9}")
        for x in range(60)
        for y in range(60)
    ]
    data_dir = write_tables(
        tmp_path, parcels=make_rows("itemid geom freguesia_1", squares, "objectid")
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: shapes.stated_place_check(spark, data_dir).toArrow()
        )
        < 400 * len(squares)
    )


def test_neighbour_sharing_hot_and_regular_edges_votes_once(spark, tmp_path):
    # Each record has unit squares at these x positions. Many records share position 0, so its edges are hot keys.
    x_positions = [[0]] * 12 + [[0, 5], [0, 6], [1], [1, 7], [2], [5], [9]]
    records = [(str(n % 11), xs, "ABC"[n % 3]) for n, xs in enumerate(x_positions)]
    parcels = [
        (key, [[make_rectangle(x, 0, 1, 1)] for x in xs], parish, None)
        for key, xs, parish in records
    ]
    data_dir = write_tables(
        tmp_path,
        parcels=make_rows("itemid geom freguesia_1 concelho_1", parcels, "objectid"),
    )

    def compute_expected(key: str, positions: list[int], parish: str) -> tuple:
        votes = Counter(
            p
            for k, xs, p in records
            if k != key and any(abs(a - b) <= 1 for a in positions for b in xs)
        )
        if not votes or parish in votes:
            return parish, votes.total(), "confirmed" if votes else "unchecked", None
        return (
            parish,
            votes.total(),
            "conflict",
            min(votes, key=lambda candidate: (-votes[candidate], candidate)),
        )

    expected = [
        (objectid, "parish", *compute_expected(*record))
        for objectid, record in enumerate(records)
    ]
    assert_same_rows(shapes.stated_place_check(spark, data_dir), expected)
