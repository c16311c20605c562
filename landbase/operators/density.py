"""Spatial density of holding seats: grid counts and kernel density estimation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    degrees,
    explode,
    floor,
    least,
    radians,
    sequence,
    when,
)

from landbase.functions.columns import to_column_map, named
from landbase.functions.numbers import exact_sum
from landbase.functions.sphere import EARTH_RADIUS_M, distance_m
from landbase.operators.export import located_holdings
from landbase.operators.integration import is_from_source
from landbase.operators.skew import repartition_across_cores


def seat_density(
    baseline: DataFrame, source_names: Sequence[str], cell_degrees: float = 0.005
) -> DataFrame:
    """Aggregate seat count and holding UAA per grid cell, with a count for each of ``source_names``.

    Positions are binned as whole microdegrees, so a seat on a boundary always falls in the east or north cell.
    """

    def cell_index(column: str) -> str:
        return f"floor(rint({column} * 1e6) / {round(cell_degrees * 1e6)})"

    source_aggs = {
        f"n_{name}_holdings": f"count_if({is_from_source(name)})"
        for name in source_names
    }
    cells = located_holdings(baseline).groupBy(
        *named(cell_x=cell_index("lon"), cell_y=cell_index("lat"))
    )
    return cells.agg(
        *named(n_holdings="count(*)", **source_aggs, uaa_ha=exact_sum("uaa_ha"))
    )


def seat_heatmap(
    baseline: DataFrame, bandwidth_m: float = 300, nodes_per_degree: int = 1000
) -> DataFrame:
    """Compute the quartic kernel density of seats, per square kilometre, at grid nodes near any seat.

    Each distinct position is exploded into the nodes within its bandwidth, which avoids a join.
    """
    bandwidth_rad = bandwidth_m / EARTH_RADIUS_M
    nodes_per_180_deg = 180 * nodes_per_degree

    def explode_nodes(centre: str, half_width: Column | float) -> Column:
        first = ceil((col(centre) - half_width) * nodes_per_degree)
        last = floor((col(centre) + half_width) * nodes_per_degree)
        capped_last = least(last, first + 2 * nodes_per_180_deg - 1)
        return explode(when(first <= last, sequence(first, capped_last)))

    sin_half_width = math.sin(bandwidth_rad) / F.abs(cos(radians("lat")))
    lon_half_width = when(sin_half_width < 1, degrees(asin(sin_half_width))).otherwise(
        180.0
    )
    node_distance = distance_m(
        "lon", "lat", f"node_x / {nodes_per_degree}", f"node_y / {nodes_per_degree}"
    )
    positions = (
        located_holdings(baseline).groupBy("lon", "lat").agg(*named(weight="count(*)"))
    )
    position_nodes = (
        repartition_across_cores(positions)
        .withColumn("node_y", explode_nodes("lat", math.degrees(bandwidth_rad)))
        .where(F.abs("node_y") < nodes_per_180_deg // 2)
        .withColumn("node_x", explode_nodes("lon", lon_half_width))
        .withColumns(
            to_column_map(
                node_x=f"pmod(node_x + {nodes_per_180_deg}, {2 * nodes_per_180_deg}) - {nodes_per_180_deg}"
            )
        )
        .withColumns(to_column_map(remoteness=f"{node_distance} / {bandwidth_m}"))
    )
    kernel_peak = 3 / (math.pi * (bandwidth_m / 1000) ** 2)
    weight = "if(remoteness < 1, weight, 0)"
    heatmap = position_nodes.groupBy("node_x", "node_y").agg(
        *named(
            n_seats=f"sum({weight})",
            density=f"sum({weight} * {kernel_peak}D * pow(1 - pow(remoteness, 2), 2))",
        )
    )
    return heatmap.where("n_seats > 0")
