"""Validate each record's stated parish and municipality against those of its neighbours.

Edges are shuffled once, and the few records on a regular edge are paired by id. Records on a *hot* edge, such as
many duplicates of one geometry, are never paired. Instead, records with an identical set of hot edges, which have
the same neighbours along them, are grouped into a *site*. Names are counted per site and summed over adjacent
sites. A parcel key must not vote for itself, so its own records in those sites are counted and subtracted.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landbase.functions.columns import to_column_map, named
from landbase.functions.text import normalize_label
from landbase.operators.geometry import explode_edges
from landbase.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    rows_per_task,
    salted_join,
)
from landbase.operators.surface import drop_null_parcel_keys
from landbase.workspace import materialize, materialize_all, materialize_as_table

LEVELS = ("parish", "municipality")

_STATED_NAME_COLUMNS = ["objectid", "parcel_id", "level", "stated_name"]
_MAX_PAIRED_RECORDS_PER_EDGE = 8


def validate_stated_places(records: DataFrame) -> DataFrame:
    """Return ``n_voters``, ``status`` and ``proposed_name`` for each keyed record and level with a stated name.

    Voters are records with a different parcel key that share an edge with the record and state a name at that
    level. The status is 'unchecked' if there are no voters, 'confirmed' if one has the same name, 'variant' if one
    matches ignoring case, accents and surrounding spaces, and 'conflict' otherwise. For the last two, the most
    frequent such spelling or name is proposed, with ties broken by code point order.
    """
    keyed = drop_null_parcel_keys(records)
    names = keyed.select("objectid", "parcel_id", *LEVELS)
    edges = _extract_undirected_edges(keyed)
    hot_keys = find_hot_keys(
        edges,
        "edge_hash",
        min(_MAX_PAIRED_RECORDS_PER_EDGE, isqrt(rows_per_task(records))),
    )
    if hot_keys.isEmpty():
        return _tally_votes(
            names, _build_pair_votes(names, _find_neighbour_pairs(edges))
        )

    hot_keys = broadcast_if_small(hot_keys.select("edge_hash"), 32)
    regular_edges, hot_edges = (
        lookup_join(edges, hot_keys, ["edge_hash"], how) for how in ("anti", "semi")
    )
    edge_sets = materialize(_build_edge_sets(hot_edges))
    pairs = materialize_as_table(_find_neighbour_pairs(regular_edges))
    sites = edge_sets.select("objectid", "site")
    members, adjacent_sites = materialize_all(
        names.join(sites, "objectid"), _find_adjacent_sites(edge_sets)
    )
    # Neighbours that share both a regular and a hot edge vote only through their site, to avoid double counting.
    pairs_with_sites = pairs.join(sites, "objectid").join(
        sites.toDF("voter", "voting_site"), "voter"
    )
    regular_pairs = pairs.join(
        pairs_with_sites.join(adjacent_sites, ["site", "voting_site"], "semi"),
        ["objectid", "voter"],
        "anti",
    )
    return _tally_votes(
        names,
        _build_pair_votes(names, regular_pairs).unionByName(
            _build_site_votes(members, adjacent_sites)
        ),
    )


def _extract_undirected_edges(records: DataFrame) -> DataFrame:
    """Return each record's edges. The hash only identifies hot edges; records are matched on ``edge`` itself."""
    endpoints = named(low="least(start, `end`)", high="greatest(start, `end`)")
    return (
        explode_edges(records.select("objectid", "geom"))
        .select("objectid", *endpoints)
        .selectExpr(
            "objectid",
            "struct(low.x AS x0, low.y AS y0, high.x AS x1, high.y AS y1) AS edge",
        )
        .withColumns(to_column_map(edge_hash="xxhash64(edge)"))
    )


def _find_neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct ``objectid``, ``voter`` pairs of different records that share an edge."""
    voters_expr = "collect_list(objectid) OVER (PARTITION BY x0, y0, x1, y1) AS voters"
    with_voters = edges.select("objectid", "edge.*").selectExpr("objectid", voters_expr)
    pairs = with_voters.selectExpr("objectid", "explode(voters) AS voter").where(
        "objectid != voter"
    )
    return pairs.repartition("voter").distinct()


def _build_pair_votes(names: DataFrame, pairs: DataFrame) -> DataFrame:
    """Emit one vote per record and neighbour. It counts only if the record's key differs from ``voter_key``."""
    voters = names.toDF("voter", "voter_key", *LEVELS)
    votes = pairs.hint("merge").join(voters, "voter")
    return votes.selectExpr(
        "objectid", "voter_key", "string(NULL) AS for_key", *LEVELS, "1L AS n_votes"
    )


def _build_edge_sets(edges: DataFrame) -> DataFrame:
    """Collect each record's ``edges`` and hash the set into a ``site`` id."""
    edge_sets = edges.groupBy("objectid").agg(
        *named(edges="sort_array(collect_set(edge))")
    )
    return edge_sets.withColumns(
        to_column_map(site="hex(xxhash64(1, edges)) || ':' || hex(xxhash64(2, edges))")
    )


def _find_adjacent_sites(edge_sets: DataFrame) -> DataFrame:
    """Return the ``site``, ``voting_site`` pairs that share an edge, including self-pairs."""
    edges = materialize(
        edge_sets.selectExpr("site", "explode(edges) AS edge").distinct()
    )
    return (
        salted_join(edges, edges.toDF("voting_site", "edge"), "edge")
        .drop("edge")
        .distinct()
    )


def _build_site_votes(members: DataFrame, adjacent_sites: DataFrame) -> DataFrame:
    """Count each member's votes per name from adjacent sites, excluding those from its own key (``for_key``)."""
    voters = members.selectExpr(
        "site AS voting_site", "parcel_id", _unpivot_levels("name")
    ).where("name IS NOT NULL")
    key_counts = materialize(
        voters.groupBy(*voters.columns).agg(*named(n_records="count(*)"))
    )
    site_counts = key_counts.groupBy("voting_site", "level", "name").agg(
        *named(n_records="sum(n_records)")
    )
    all_votes = lookup_join(
        adjacent_sites, site_counts, ["voting_site"], "inner"
    ).groupBy("site", "level", "name")
    key_sites = lookup_join(
        members.select("site", "parcel_id").distinct(),
        adjacent_sites,
        ["site"],
        "inner",
    )
    self_votes = key_sites.join(key_counts, ["voting_site", "parcel_id"]).groupBy(
        "site", "parcel_id", "level", "name"
    )
    level_exprs = {level: f"if(level = '{level}', name, NULL)" for level in LEVELS}
    vote_cols = named(
        voter_key="string(NULL)",
        for_key="parcel_id",
        **level_exprs,
        n_votes="n_around - coalesce(n_own, 0)",
    )
    return (
        lookup_join(
            members.drop(*LEVELS),
            all_votes.agg(*named(n_around="sum(n_records)")),
            ["site"],
            "inner",
        )
        .join(
            self_votes.agg(*named(n_own="sum(n_records)")),
            ["site", "parcel_id", "level", "name"],
            "left",
        )
        .select("objectid", *vote_cols)
        .where("n_votes > 0")
    )


def _tally_votes(names: DataFrame, votes: DataFrame) -> DataFrame:
    """Derive the status of each stated name. The join and all aggregations reuse one shuffle by ``objectid``."""
    unpivoted = names.repartition("objectid").selectExpr(
        "objectid", "parcel_id", _unpivot_levels("stated_name")
    )
    stated_names = (
        unpivoted.where("stated_name IS NOT NULL")
        .groupBy(*_STATED_NAME_COLUMNS)
        .agg(*named(n_rows="int(count(*))"))
    )
    join_condition = expr(
        "objectid = voted_on AND coalesce(parcel_id != voter_key, parcel_id = for_key)"
    )
    level_cases = " ".join(f"WHEN '{level}' THEN {level}" for level in LEVELS)
    votes_by_name = (
        stated_names.join(
            votes.withColumnRenamed("objectid", "voted_on").hint("merge"),
            join_condition,
            "left",
        )
        .groupBy(
            *_STATED_NAME_COLUMNS,
            "n_rows",
            *named(name=f"CASE level {level_cases} END"),
        )
        .agg(*named(n_votes="sum(n_votes)"))
    )
    is_variant = f"{normalize_label('name')} = {normalize_label('stated_name')}"
    match_rank = f"CASE WHEN name IS NULL THEN 3 WHEN name = stated_name THEN 0 WHEN {is_variant} THEN 1 ELSE 2 END"
    tallies = votes_by_name.groupBy(*_STATED_NAME_COLUMNS, "n_rows").agg(
        *named(
            n_voters="coalesce(sum(n_votes) FILTER (WHERE name IS NOT NULL), 0)",
            best=f"min(struct({match_rank} AS remoteness, -n_votes, name))",
        )
    )
    result_cols = named(
        status="array('confirmed', 'variant', 'conflict', 'unchecked')[best.remoteness]",
        proposed_name="if(best.remoteness > 0, best.name, NULL)",
    )
    exploded = tallies.selectExpr("*", "explode(array_repeat(true, n_rows))")
    return exploded.select("objectid", "level", "stated_name", "n_voters", *result_cols)


def _unpivot_levels(value_col: str) -> str:
    stack_args = ", ".join(f"'{level}', {level}" for level in LEVELS)
    return f"stack({len(LEVELS)}, {stack_args}) AS (level, {value_col})"
