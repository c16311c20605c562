"""Build the baseline with deferred geometry reads: select seats first, then reproject only their shapes.

This is faster when shapes have many vertices. It costs two materialized tables and a second scan of the shapes,
for holdings whose seat parcel has no usable geometry and falls back to the next candidate's position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from landbase.functions.columns import named
from landbase.functions.projection import CoordinateSystem
from landbase.operators import geometry, seats
from landbase.operators.key_filter import apply_bloom_filter
from landbase.operators.skew import lookup_join
from landbase.operators.surface import deduplicate_records, drop_null_parcel_keys
from landbase.workspace import materialize, materialize_with_metrics


def build_baseline_with_deferred_positions(
    parcels: DataFrame, records: DataFrame, crs: CoordinateSystem
) -> DataFrame:
    """Return the same rows as ``holding_baseline``, deriving positions from the shapes in ``records``."""
    parcels = materialize(parcels)
    baseline = seats.holding_baseline(parcels)
    holdings, metrics = materialize_with_metrics(
        baseline.drop("lon", "lat"), n_seats="count(seat_parcel_id)"
    )
    seat_positions = _lookup_positions(
        records,
        holdings.select(*named(parcel_id="seat_parcel_id")),
        metrics["n_seats"],
        crs,
    )

    needs_fallback = "lon IS NULL AND seat_parish_n_parcels > 1"
    with_positions, metrics = materialize_with_metrics(
        lookup_join(
            holdings,
            seat_positions.withColumnRenamed("parcel_id", "seat_parcel_id"),
            ["seat_parcel_id"],
        ),
        n_candidates=f"sum(if({needs_fallback}, seat_parish_n_parcels, 0))",
    )
    if metrics["n_candidates"]:
        fallback_holdings = with_positions.where(needs_fallback).drop("lon", "lat")
        candidates = materialize(
            seats.seat_candidates(seats.attach_seat_parish(parcels, fallback_holdings))
        )
        candidate_positions = candidates.join(
            _lookup_positions(records, candidates, metrics["n_candidates"], crs),
            "parcel_id",
        )
        fallback_positions = seats.select_seat_parcel(candidate_positions).select(
            "holding_id", "lon", "lat"
        )
        with_positions = with_positions.where(
            f"({needs_fallback}) IS NOT TRUE"
        ).unionByName(fallback_holdings.join(fallback_positions, "holding_id", "left"))
    return with_positions.select(*baseline.columns)


def _lookup_positions(
    records: DataFrame, parcel_keys: DataFrame, n_keys: int, crs: CoordinateSystem
) -> DataFrame:
    """Return ``lon`` and ``lat`` for the given parcel keys. The result may include Bloom filter false positives."""
    shapes = drop_null_parcel_keys(records).select(
        "objectid", "parcel_id", "area_ha", "geom"
    )
    centroids = geometry.parcel_centroids(
        apply_bloom_filter(shapes, parcel_keys, "parcel_id", n_keys), crs
    )
    return deduplicate_records(centroids).drop("area_ha")
