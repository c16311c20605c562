"""Group each holding's adjacent parcels into contiguous land blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least

from landbase.functions.columns import named
from landbase.functions.numbers import exact_sum
from landbase.operators.components import connected_components
from landbase.operators.geometry import explode_edges
from landbase.operators.skew import lookup_join
from landbase.operators.surface import drop_null_holdings
from landbase.workspace import materialize


def find_contiguous_land_blocks(records: DataFrame) -> DataFrame:
    """Return the block ID (the block's smallest ``objectid``) and block size for each record with a holding.

    Two records of a holding are adjacent if they share an identical edge; a shared vertex is not enough.
    """
    held_records = drop_null_holdings(records)
    components = connected_components(
        _link_adjacent_records(held_records), near="holding_id"
    )
    members = materialize(
        held_records.join(components, col("objectid") == col("node"), "left").select(
            "objectid",
            "holding_id",
            "area_ha",
            coalesce("component", "objectid").alias("block"),
        )
    )
    blocks = members.groupBy("block").agg(
        *named(
            block_id="min(objectid)",
            block_records="count(*)",
            block_area_ha=exact_sum("area_ha"),
        )
    )
    return lookup_join(members, blocks, ["block"]).drop("area_ha", "block")


def _link_adjacent_records(held_records: DataFrame) -> DataFrame:
    """Link each record on a shared edge to the smallest ``objectid`` on that edge, to avoid generating all pairs."""
    min_vertex = least("start", "end")
    max_vertex = greatest("start", "end")
    edge_coords = {
        "x0": min_vertex.x,
        "y0": min_vertex.y,
        "x1": max_vertex.x,
        "y1": max_vertex.y,
    }
    join_keys = ["holding_id", *edge_coords]
    edges = explode_edges(held_records.select("objectid", "holding_id", "geom")).select(
        "holding_id", *named(**edge_coords, b="objectid")
    )
    shared_edges = (
        edges.groupBy(*join_keys)
        .agg(*named(a="min(b)", last="max(b)"))
        .where("a < last")
    )
    links = lookup_join(edges, shared_edges, join_keys, "inner").where("a != b")
    return links.select("a", "b", "holding_id")
