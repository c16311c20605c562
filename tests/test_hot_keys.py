"""Force the skew-handling code paths on small tables and compare them with naive implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, row_number

from landbase.operators import ordering
from landbase.operators.components import connected_components
from landbase.operators.lineage import resolve_parcel_lineage
from landbase.operators.ordering import OrderedGroups
from landbase.operators.similar_text import join_within_two_edits
from landbase.operators.skew import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
    _compute_salt_counts,
    lookup_join,
    salted_join,
)
from tests.support.compare import assert_same_rows, query, rows
from tests.support.settings import spark_settings

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_keys = [1, 5] * 20 + [2, 3, None]
    right_keys = [1, 2, 6] * 9 + [4, None]
    left = spark.createDataFrame(
        [(key, n % 7) for n, key in enumerate(left_keys)], "key int, a int"
    )
    right = spark.createDataFrame(
        [(key, n % 3) for n, key in enumerate(right_keys)], "key int, b int"
    )
    assert_same_rows(salted_join(left, right, "key", how), left.join(right, "key", how))


def test_aqe_splits_skewed_partition_in_lookup_join_with_aggregate(spark, capsys):
    ids_df = spark.range(60_000, numPartitions=6)
    parcels_df = ids_df.selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with spark_settings(spark, skew_join_conf):
        joined_df = lookup_join(parcels_df, parcels_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_ordered_groups_match_window_functions(spark):
    df = spark.range(90).selectExpr(
        "nullif(if(id < 80, id % 2, id), 0) AS key", "xxhash64(id) AS place"
    )
    groups = OrderedGroups.of(df, ["key"], ["place"])
    is_even = col("place") % 2 == 0
    actual = (
        groups.numbered("n")
        .sized("size")
        .running_count("even", is_even)
        .previous("last", col("place"))
    )
    window = Window.partitionBy("key").orderBy("place")
    expected = df.select(
        "*",
        row_number().over(window),
        count("*").over(Window.partitionBy("key")),
        count_if(is_even).over(window),
        lag("place").over(window),
    )
    assert groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 10
    assert_same_rows(actual.rows(), expected)


def test_splits_all_hot_keys_when_key_list_exceeds_broadcast_threshold(spark):
    df = spark.range(1_200 * 201).selectExpr("id % 1200 AS key", "id")
    subset_df = df.where("id < 1200 * 15")
    with spark_settings(
        spark, {ROWS_PER_TASK_SETTING: "200", BROADCAST_BYTES_SETTING: "0"}
    ):
        with mock.patch.object(ordering, "_MAX_SLICES", 7):
            groups = OrderedGroups.of(df, ["key"], ["id"]).numbered("n")
        assert groups.ordinary.isEmpty()
        assert groups.rows().where("n = id div 1200 + 1").count() == 1_200 * 201
        assert (
            _compute_salt_counts(subset_df, subset_df, "key")
            .where("_n_left * _n_right > 1")
            .count()
            == 1_200
        )
        assert (
            salted_join(subset_df, subset_df.toDF("key", "other"), "key").count()
            == 1_200 * 15 * 15
        )


def test_connected_components_handles_long_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((100, n) for n in range(101, 140)),
        (200, 200),
        (7, 7),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(60)),
        list(range(100, 140)),
        [200],
    ]


def test_lineage_resolves_deep_chain_and_detects_cycles(spark):
    chain = [(f"P{n}", f"P{n - 1}") for n in range(1, 150)]
    cyclic_edges = [("A", "B"), ("B", "C"), ("C", "A"), ("D", "A"), ("Self", "Self")]
    parents = spark.createDataFrame(
        chain + cyclic_edges, "parcel_id string, parent_id string"
    )
    holders = spark.createDataFrame(
        [("P0", 7), ("A", 8)], "parcel_id string, holding_id long"
    )
    expected = [
        (*edge, "P0", depth, 7, False) for depth, edge in enumerate(chain, start=1)
    ]
    expected += [(*edge, None, None, None, True) for edge in cyclic_edges]
    assert_same_rows(resolve_parcel_lineage(parents, holders), expected)


def test_fuzzy_join_matches_brute_force_levenshtein(spark, empty_zone):
    rng = random.Random(2)
    stems = [
        "".join(letters) for size in range(6) for letters in product("abc", repeat=size)
    ]
    names = [
        "".join(parts)
        for parts in product(["", "sociedade agricola "], stems, ["", " lda"])
    ]
    left, right = ([*rng.choices(names, k=90), "", "a"] for _ in range(2))
    actual = join_within_two_edits(
        spark.createDataFrame([(text,) for text in left], "left string"),
        spark.createDataFrame([(text,) for text in right], "right string"),
    )
    cross_join_sql = f"""
        SELECT DISTINCT a, b, levenshtein(a, b) AS distance
        FROM unnest({left}) l(a), unnest({right}) r(b)
        WHERE distance <= 2"""
    assert_same_rows(actual, query(empty_zone, cross_join_sql))


def test_running_total_accumulates_across_slices(spark):
    df = spark.range(30).selectExpr(
        "id", "if(id < 27, NULL, 1) AS key", "id * id - 50 AS amount"
    )
    actual = OrderedGroups.of(df, ["key"], ["id"]).running_total("total", col("amount"))
    assert_same_rows(
        actual.rows(),
        df.selectExpr("*", "sum(amount) OVER (PARTITION BY key ORDER BY id) AS total"),
    )
