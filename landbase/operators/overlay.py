"""Planar overlays: parcel overlaps, greenhouse-to-parcel matching and point-in-polygon joins."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, expr, isnull, struct, when

from landbase.functions.bands import split_into_bands
from landbase.functions.columns import to_column_map, named, make_struct
from landbase.functions.faults import find_geometry_errors
from landbase.functions.numbers import sum_counts, exact_sum
from landbase.functions.projection import CoordinateSystem
from landbase.functions.shapes import contains, reproject
from landbase.functions.trapezoids import (
    clip_trapezoid,
    lies_below,
    intersection_area,
    trapezoid_area,
    trapezoid_bounds,
    decompose_into_trapezoids,
)
from landbase.operators.boxes import (
    CELL_DEGREES,
    CELL_M,
    boxes_intersect,
    join_boxes_across_groups,
    self_join_intersecting_boxes,
    join_intersecting_boxes,
)
from landbase.operators.ordering import OrderedGroups
from landbase.operators.skew import find_hot_keys, lookup_join, rows_per_task
from landbase.operators.surface import drop_null_holdings, drop_null_parcel_keys
from landbase.workspace import materialize, materialize_all, run_concurrently

# Overlaps up to this area are treated as digitizing errors between neighbours and ignored.
SLIVER_M2 = 1.0

_RECORD_COLUMNS = ("objectid", "parcel_id", "holding_id")
_PIECES_PER_SLAB = 32


@dataclass(frozen=True)
class Footprints:
    """A layer's shapes, deduplicated and decomposed into trapezoids for overlays.

    ``members`` holds the layer's rows with a ``shape_id`` in place of ``geom``. ``slabs`` holds each valid
    shape's trapezoids from west to east, a few dozen ``pieces`` per row, with their bounding ``box``.
    Only slabs whose boxes intersect are compared, so a complex shape is never replicated in full per neighbour.
    """

    members: DataFrame
    slabs: DataFrame

    @classmethod
    def of(cls, layer: DataFrame, **measures: str) -> Footprints:
        """Materialize a layer's distinct shapes as trapezoids, aggregating any ``measures`` per shape."""
        distinct_shapes = layer.groupBy("geom").agg(
            *named(shape_id=_hash_geometry("geom"), **measures)
        )
        members, slabs = materialize_all(
            layer.withColumn("shape_id", _hash_geometry("geom")).drop("geom"),
            _split_into_slabs(
                distinct_shapes.select(
                    "shape_id",
                    *measures,
                    *named(pieces=decompose_into_trapezoids("geom")),
                )
            ),
        )
        return cls(members, slabs)

    def areas(self, where: str = "true") -> DataFrame:
        """Return ``shape_id`` and ``area`` for each valid shape, optionally filtered on its measures."""
        return (
            self.slabs.where("slab_no = 0")
            .where(where)
            .select("shape_id", *named(area="shape_area"))
        )


def find_parcel_overlaps(records: DataFrame) -> DataFrame:
    """Return pairs of records with different parcel keys whose valid shapes overlap. Coordinates are in metres."""
    keyed_records = drop_null_parcel_keys(records).select(*_RECORD_COLUMNS, "geom")
    # Compare key hashes: min/max on string keys would force a sort-based aggregation of all shapes.
    parcels = Footprints.of(
        keyed_records,
        has_several_keys="min(xxhash64(parcel_id)) != max(xxhash64(parcel_id))",
    )
    shape_pairs = materialize(
        _find_overlapping_shapes(parcels).unionByName(
            _find_shapes_with_multiple_keys(parcels)
        )
    )
    return _expand_to_record_pairs(shape_pairs, parcels.members).select(
        *named(
            objectid_a="least(objectid_a, objectid_b)",
            objectid_b="greatest(objectid_a, objectid_b)",
        ),
        "overlap_m2",
        *named(same_holding="holding_a = holding_b"),
    )


def overlay_greenhouses(
    greenhouses: DataFrame,
    records: DataFrame,
    subparcels: DataFrame,
    cover_classes: DataFrame,
    tie_tolerance_m2: float = 0.001,
) -> DataFrame:
    """Match each valid greenhouse footprint to a parcel record and report whether it declares protected crops.

    The parcel with the largest overlap is selected. Ties go to the lowest ``objectid``.
    """
    greenhouse_footprints, parcels = run_concurrently(
        records.sparkSession,
        lambda: Footprints.of(greenhouses.select("greenhouse_id", "geom")),
        lambda: Footprints.of(
            drop_null_parcel_keys(records).select(*_RECORD_COLUMNS, "geom")
        ),
    )
    protected_classes = cover_classes.where("crop_group = 'protected'")
    protected_subparcels = subparcels.join(
        protected_classes, expr("land_cover = cover_label"), "left_semi"
    )
    declared_parcels = (
        drop_null_parcel_keys(protected_subparcels)
        .select("parcel_id", *named(is_declared="true"))
        .distinct()
    )
    best_matches = lookup_join(
        _find_largest_overlaps(greenhouse_footprints, parcels, tie_tolerance_m2),
        declared_parcels,
        ["parcel_id"],
    )
    shape_matches = greenhouse_footprints.areas().join(best_matches, "shape_id", "left")
    status = (
        when(isnull("objectid"), "unregistered")
        .when(col("is_declared"), "declared")
        .otherwise("undeclared")
    )
    return lookup_join(
        greenhouse_footprints.members, shape_matches, ["shape_id"], "inner"
    ).select(
        "greenhouse_id",
        col("area").alias("footprint_m2"),
        "objectid",
        "holding_id",
        "overlap_m2",
        status.alias("status"),
    )


def join_points_to_shapes(
    points: DataFrame, layer: DataFrame, crs: CoordinateSystem
) -> DataFrame:
    """Join each distinct ``lon``, ``lat`` to the layer rows whose valid shape contains it.

    A point is only tested against the band at its latitude, so a complex shape is never replicated in full.
    """
    attributes = layer.drop("geom").columns
    point_box = make_struct(xmin="lon", ymin="lat", xmax="lon", ymax="lat")
    banded = layer.select(
        *attributes,
        *named(
            faults=find_geometry_errors("geom"),
            bands=split_into_bands(reproject("geom", crs)),
        ),
    )
    distinct_points, valid_bands = materialize_all(
        points.select("lon", "lat").distinct().withColumn("box", point_box),
        banded.select(*attributes, expr("inline(if(size(faults) = 0, bands, NULL))")),
    )
    candidates = join_intersecting_boxes(
        distinct_points, valid_bands, CELL_DEGREES
    ).where("left.lat < right.box.ymax")
    matches = candidates.where(contains("right.geom", "left.lon", "left.lat"))
    return matches.select(
        "left.lon", "left.lat", *(f"right.{name}" for name in attributes)
    )


def double_counted_land(
    plots: DataFrame, records: DataFrame, crs: CoordinateSystem
) -> DataFrame:
    """Count each holding's plots that lie on registry holdings' parcels, and find the registry holding with the most.

    A plot counts once even if several shapes contain it. Ties go to the smallest registry holding ID.
    """
    plot_locations = materialize(
        plots.groupBy("holding_id", "lon", "lat").agg(
            *named(n_plots="count(*)", uaa_ha=exact_sum("uaa_ha"))
        )
    )
    registry_shapes = drop_null_holdings(drop_null_parcel_keys(records)).select(
        col("holding_id").alias("host_id"), "geom"
    )
    matches = materialize(
        join_points_to_shapes(
            plot_locations.where("lon IS NOT NULL"), registry_shapes, crs
        ).distinct()
    )
    covered_locations = matches.select(
        "lon", "lat", *named(is_covered="true")
    ).distinct()
    totals = (
        lookup_join(plot_locations, covered_locations, ["lon", "lat"])
        .groupBy("holding_id")
        .agg(
            *named(
                n_plots=sum_counts("n_plots"),
                n_located=sum_counts("n_plots", where="lon IS NOT NULL"),
                uaa_ha=exact_sum("uaa_ha"),
                n_on_registry=sum_counts("n_plots", where="is_covered"),
                doubled_uaa_ha=exact_sum("uaa_ha", where="is_covered"),
            )
        )
    )
    best_matches = (
        lookup_join(plot_locations, matches, ["lon", "lat"], "inner")
        .groupBy("holding_id", "host_id")
        .agg(*named(n_shared="sum(n_plots)"))
        .groupBy("holding_id")
        .agg(
            *named(
                registry_holding_id="min_by(host_id, (-n_shared, host_id))",
                n_shared_plots="max(n_shared)",
            )
        )
    )
    return totals.join(best_matches, "holding_id", "left").fillna({"n_shared_plots": 0})


def _split_into_slabs(shapes: DataFrame) -> DataFrame:
    """Split each shape's trapezoids into slabs. Invalid shapes produce no rows."""
    area = f"aggregate(pieces, 0D, (total, piece) -> total + {trapezoid_area('piece')})"
    ordered = shapes.withColumns(
        to_column_map(shape_area=area, pieces="sort_array(pieces)")
    )
    slab_indices = f"sequence(0, int((array_size(pieces) - 1) div {_PIECES_PER_SLAB}))"
    slabs = f"transform({slab_indices}, n -> slice(pieces, n * {_PIECES_PER_SLAB} + 1, {_PIECES_PER_SLAB}))"
    box = make_struct(
        xmin="array_min(pieces.x0)",
        ymin="array_min(pieces.low0 || pieces.low1)",
        xmax="array_max(pieces.x1)",
        ymax="array_max(pieces.high0 || pieces.high1)",
    )
    exploded = ordered.selectExpr(
        *ordered.drop("pieces").columns, f"posexplode({slabs}) AS (slab_no, pieces)"
    )
    return exploded.withColumn("box", box)


def _compute_overlap_areas(slab_pairs: DataFrame) -> DataFrame:
    """Aggregate candidate slab pairs into ``shape_a``, ``shape_b`` and ``overlap_m2``, dropping slivers."""
    box_a = trapezoid_bounds("a")
    box_b = trapezoid_bounds("b")
    return (
        slab_pairs.withColumn("a", explode("left.pieces"))
        .where(boxes_intersect(box_a, "right.box"))
        .withColumn("b", explode("right.pieces"))
        .where(f"a.x0 < b.x1 AND b.x0 < a.x1 AND {boxes_intersect(box_a, box_b)}")
        .select(
            *named(shape_a="left.shape_id", shape_b="right.shape_id"),
            *named(a=clip_trapezoid("a", "b"), b=clip_trapezoid("b", "a")),
        )
        # Most pairs only touch and contribute no area, so filter them out before the shuffle.
        .where(f"NOT ({lies_below('a', 'b')} OR {lies_below('b', 'a')})")
        .groupBy("shape_a", "shape_b")
        .agg(*named(overlap_m2=f"sum({intersection_area('a', 'b')})"))
        .where(col("overlap_m2") > SLIVER_M2)
    )


def _find_overlapping_shapes(parcels: Footprints) -> DataFrame:
    """Return each pair of distinct overlapping shapes once, skipping comparisons within a hot key."""

    def find_overlaps_within(slabs: DataFrame) -> DataFrame:
        slab_pairs = self_join_intersecting_boxes(
            slabs.select("shape_id", "pieces", "box"), CELL_M
        )
        return _compute_overlap_areas(
            slab_pairs.where("left.shape_id < right.shape_id")
        )

    hot_keys = find_hot_keys(
        parcels.members, "parcel_id", math.isqrt(rows_per_task(parcels.members))
    )
    if not (n_hot_keys := hot_keys.count()):
        return find_overlaps_within(parcels.slabs)
    # Each hot key's shapes form a group. Group 0 holds the rest, including shapes shared by multiple keys.
    key_groups = (
        OrderedGroups.of(hot_keys.select("parcel_id"), [], ["parcel_id"])
        .numbered("group_no")
        .rows()
    )
    unique_key = "if(min(parcel_id) = max(parcel_id), min(parcel_id), NULL)"
    shape_keys = parcels.members.groupBy("shape_id").agg(*named(parcel_id=unique_key))
    shape_groups = lookup_join(shape_keys, key_groups, ["parcel_id"]).select(
        "shape_id", *named(group_no="nvl(group_no, 0)")
    )
    slabs = materialize(parcels.slabs.join(shape_groups, "shape_id", "left"))
    cross_group_overlaps = _compute_overlap_areas(
        join_boxes_across_groups(slabs, n_hot_keys, CELL_M)
    )
    return find_overlaps_within(slabs.where("group_no = 0")).unionByName(
        cross_group_overlaps
    )


def _find_shapes_with_multiple_keys(parcels: Footprints) -> DataFrame:
    """Return each shape shared by multiple parcel keys as a fully overlapping self-pair."""
    shared_shapes = parcels.areas(where="has_several_keys").where(
        col("area") > SLIVER_M2
    )
    return shared_shapes.select(
        *named(shape_a="shape_id", shape_b="shape_id", overlap_m2="area")
    )


def _expand_to_record_pairs(shape_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand shape pairs into pairs of records with different parcel keys.

    Keys are paired before records, so duplicates of a record are never joined to each other.
    """
    shape_ids = shape_pairs.select(
        *named(shape_id="explode(array(shape_a, shape_b))")
    ).distinct()
    records = materialize(lookup_join(members, shape_ids, ["shape_id"], "semi")).select(
        "shape_id", *_RECORD_COLUMNS
    )
    records_a = records.toDF("shape_a", "objectid_a", "key_a", "holding_a")
    records_b = records.toDF("shape_b", "objectid_b", "key_b", "holding_b")
    return (
        shape_pairs.transform(
            lookup_join,
            records_a.select("shape_a", "key_a").distinct(),
            ["shape_a"],
            "inner",
        )
        .transform(
            lookup_join,
            records_b.select("shape_b", "key_b").distinct(),
            ["shape_b"],
            "inner",
        )
        .where("if(shape_a = shape_b, key_a < key_b, key_a != key_b)")
        .transform(lookup_join, records_a, ["shape_a", "key_a"], "inner")
        .transform(lookup_join, records_b, ["shape_b", "key_b"], "inner")
    )


def _find_largest_overlaps(
    footprints: Footprints, parcels: Footprints, tie_tolerance_m2: float
) -> DataFrame:
    """Return the parcel record with the largest ``overlap_m2`` for each ``shape_id`` in ``footprints``."""
    overlaps = materialize(
        _compute_overlap_areas(
            join_intersecting_boxes(footprints.slabs, parcels.slabs, CELL_M)
        )
    )
    max_overlaps = overlaps.groupBy("shape_a").agg(*named(largest_m2="max(overlap_m2)"))
    tied = lookup_join(overlaps, max_overlaps, ["shape_a"]).where(
        f"overlap_m2 >= largest_m2 - {tie_tolerance_m2}"
    )
    first_records = parcels.members.groupBy(*named(shape_b="shape_id")).agg(
        F.min(struct(*_RECORD_COLUMNS)).alias("first")
    )
    return (
        lookup_join(tied, first_records, ["shape_b"])
        .groupBy(*named(shape_id="shape_a"))
        .agg(F.min(struct("first.*", "overlap_m2")).alias("host"))
        .select("shape_id", "host.*")
    )


def _hash_geometry(geom: str) -> Column:
    """Return a 128-bit hash of the geometry as a string."""
    # xxhash64 skips nulls, such as missing Z values, so also hash each ring's vertex and coordinate counts.
    ring_sizes = "array(array_size(ring), array_size(flatten(ring)))"
    structure = f"string(transform({geom}, polygon -> transform(polygon, ring -> {ring_sizes})))"
    hashes = (expr(f"hex(xxhash64({seed}, {geom}, {structure}))") for seed in (1, 2))
    return concat_ws(":", *hashes)
