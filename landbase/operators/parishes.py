"""Propose a parish for parcels that lack one and therefore cannot be a holding's seat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    isnull,
    min_by,
    rint,
    row_number,
    struct,
    zeroifnull,
)

from landbase.functions.columns import named
from landbase.operators.nearest import find_nearest_sites
from landbase.workspace import materialize

_MILLIMETRE = 0.001


def propose_missing_parishes(
    parcels: DataFrame, n_neighbours: int = 5, radius_m: float = 500
) -> DataFrame:
    """Propose each missing parish by a vote among the parcel's k nearest neighbours that have one.

    Neighbours are ranked by distance in whole millimetres, then by parcel key. A tied vote goes to the
    parish of the nearest neighbour among those tied.
    """
    parcels = materialize(
        parcels.select("parcel_id", "holding_id", "parish", "lon", "lat")
    )
    located = parcels.where("lon IS NOT NULL")
    is_parish_missing = isnull("parish")
    neighbours = find_nearest_sites(
        located.where(is_parish_missing).select("parcel_id", "lon", "lat"),
        "parcel_id",
        located.where(~is_parish_missing).select(
            *named(voter_id="parcel_id"), "parish", "lon", "lat"
        ),
        "voter_id",
        radii_m=[radius_m + _MILLIMETRE],
        k=n_neighbours,
        tie_m=2 * _MILLIMETRE,
    )
    distance_mm = rint(col("distance_m") * 1000)
    rank = row_number().over(
        Window.partitionBy("parcel_id").orderBy(distance_mm, "voter_id")
    )
    ranked = neighbours.where(distance_mm <= radius_m * 1000).withColumn("turn", rank)
    votes = (
        ranked.where(col("turn") <= n_neighbours)
        .groupBy("parcel_id", "parish")
        .agg(*named(n_votes="count(*)", turn="min(turn)"))
    )
    proposals = votes.groupBy("parcel_id").agg(
        *named(
            proposed_parish=min_by("parish", struct(-col("n_votes"), "turn")),
            n_voters="sum(n_votes)",
            n_votes="max(n_votes)",
        )
    )
    counts = (
        zeroifnull(name).cast("int").alias(name) for name in ("n_voters", "n_votes")
    )
    with_proposals = parcels.where(is_parish_missing).join(
        proposals, "parcel_id", "left"
    )
    return with_proposals.select("parcel_id", "holding_id", "proposed_parish", *counts)
