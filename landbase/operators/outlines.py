"""Dissolve each holding's parcels into one outline.

Every edge is directed so that its polygon's interior is on its left. The outline consists of the edge
segments with no other polygon of the holding immediately to their right. Each crossing with a
neighbour's boundary is an entry or exit event along the edge, so a running sum of the events
identifies the covered segments. This handles shared boundaries, partly shared boundaries, overlaps
and enclosed parcels without special cases.

The work is partitioned by grid cell and by edge, regardless of holding size. An edge with no events
is entirely uncovered and stays in its polygon's row. Only the final boundary of a patch (a connected
component of polygons) is collected into a single row, as the output requires.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)

from landbase.functions.columns import to_column_map, named, make_struct
from landbase.functions.faults import find_geometry_errors
from landbase.functions.numbers import SQUARE_METRES_PER_HECTARE
from landbase.functions.outline import rings_from_segments
from landbase.functions.shapes import bounds, contains, oriented_edges
from landbase.operators.boxes import CELL_M, join_intersecting_boxes
from landbase.operators.components import connected_components
from landbase.operators.ordering import OrderedGroups
from landbase.operators.skew import lookup_join
from landbase.operators.surface import drop_null_holdings
from landbase.workspace import materialize

# Grouping keys for the dissolve. `lot` is 0, except while stacked shapes are merged in batches.
_DISSOLVE_KEYS = ("holding_id", "lot")
_EDGE_COLUMNS = ("polygon", "edge_no", "x0", "y0", "x1", "y1")
_EDGE_LENGTH = "hypot(x1 - x0, y1 - y0)"
_MERGE_BATCH_SIZE = 16

# Points within this distance are treated as equal. Intersections are rounded to a tenth of it,
# so that both edges compute the same point.
_TOLERANCE_M = 1e-5


def build_holding_outlines(records: DataFrame) -> DataFrame:
    """Return one row per connected part of each holding's dissolved land, largest first, with its ``geom``.

    Coordinates are in metres. Parts that only touch at a point stay separate. Open rings are closed;
    records with any other geometry error are skipped and counted in ``n_skipped``. A holding with no
    usable geometry gets one row with null ``part_no`` and ``geom``.
    """
    is_usable = size(array_remove(find_geometry_errors("geom"), "open_ring")) == 0
    shapes = materialize(
        drop_null_holdings(records).select(
            "holding_id", when(is_usable, col("geom")).alias("geom")
        )
    )
    parts = _dissolve(
        _merge_stacked_shapes(shapes.where("geom IS NOT NULL").distinct()).withColumn(
            "lot", lit(0)
        )
    )
    numbered = (
        OrderedGroups.of(parts, ["holding_id"], [-col("area"), "corner"])
        .numbered("part_no")
        .sized("n_parts")
    )
    holdings = shapes.groupBy("holding_id").agg(
        *named(n_records="count(*)", n_skipped="count_if(geom IS NULL)")
    )
    return lookup_join(holdings, numbered.rows(), ["holding_id"]).select(
        "holding_id",
        *named(part_no="int(part_no)", n_parts="int(coalesce(n_parts, 0))"),
        "n_records",
        "n_skipped",
        *named(
            n_holes="coalesce(array_size(rings) - 1, 0)",
            outline_ha=f"coalesce(area, 0) / {SQUARE_METRES_PER_HECTARE}",
            perimeter_m="coalesce(perimeter_m, 0)",
            geom="if(rings IS NULL, NULL, array(rings))",
        ),
    )


def _merge_stacked_shapes(shapes: DataFrame) -> DataFrame:
    """Add each shape's bounding ``box``, dissolving shapes stacked at one location in small batches."""
    location_key = (
        "xxhash64(holding_id, floor(box.xmin / 10), floor(box.ymin / 10)) AS spot"
    )
    completed = []
    while True:
        keyed = materialize(
            shapes.withColumn("box", bounds("geom")).selectExpr("*", location_key)
        )
        hot_locations = (
            keyed.groupBy("spot").count().where(f"count > {4 * _MERGE_BATCH_SIZE}")
        )
        if hot_locations.isEmpty():
            return reduce(DataFrame.unionByName, completed, keyed).drop("spot")
        completed.append(lookup_join(keyed, hot_locations, ["spot"], "left_anti"))
        batch_key = f"xxhash64(spot, pmod(xxhash64(geom), ceil(count / {_MERGE_BATCH_SIZE}))) AS lot"
        batched = materialize(
            lookup_join(keyed, hot_locations, ["spot"], "inner").selectExpr(
                "*", batch_key
            )
        )
        merged = (
            _dissolve(batched)
            .groupBy(*_DISSOLVE_KEYS)
            .agg(*named(geom="sort_array(collect_list(rings))"))
        )
        shapes = merged.select("holding_id", "geom").distinct()


def _dissolve(shapes: DataFrame) -> DataFrame:
    """Return one row per connected part, with ``rings`` (shell first), ``area``, ``perimeter_m`` and ``corner``."""
    rings = _build_boundary_rings(_explode_polygons(shapes))
    holed_patch_rings = rings.where("has_holes")
    assigned = holed_patch_rings.join(
        _find_enclosing_shells(holed_patch_rings), "ring_id", "left"
    ).withColumns(
        # Rounding may leave a sliver hole outside every shell. Assign it to its patch's largest shell.
        to_column_map(part="if(area > 0, ring_id, coalesce(host, largest))")
    )
    ring_struct = "struct(area, length, corner, ring)"
    grouped = assigned.groupBy(*_DISSOLVE_KEYS, "part").agg(
        *named(rings=f"sort_array(collect_list({ring_struct}), false)")
    )
    without_holes = rings.where("NOT has_holes").select(
        *_DISSOLVE_KEYS, *named(rings=f"array({ring_struct})")
    )
    return (
        grouped.drop("part")
        .unionByName(without_holes)
        .select(
            *_DISSOLVE_KEYS,
            *named(
                rings="rings.ring",
                area=_array_sum("rings.area"),
                perimeter_m=_array_sum("rings.length"),
                corner="rings[0].corner",
            ),
        )
    )


def _build_boundary_rings(polygons: DataFrame) -> DataFrame:
    """Materialize one row per ``ring`` of each patch, with the patch's ``has_holes`` flag.

    Holes have a negative ``area``.
    """
    box_pairs = join_intersecting_boxes(
        *[polygons.drop("edges")] * 2, CELL_M, _DISSOLVE_KEYS
    ).where("left.polygon < right.polygon")
    links = box_pairs.select(
        "left.holding_id", *named(a="left.polygon", b="right.polygon")
    )
    patches = connected_components(links, near="holding_id").withColumnRenamed(
        "node", "polygon"
    )
    boundaries = (
        _find_boundary_segments(polygons)
        .join(patches, "polygon", "left")
        .where("size(stretches) > 0")
        .groupBy(*_DISSOLVE_KEYS, *named(patch="coalesce(component, polygon)"))
        .agg(
            *named(
                rings=rings_from_segments(
                    sort_array(flatten(collect_list("stretches")))
                )
            )
        )
    )

    def sum_over_edges(term: str) -> str:
        return _array_sum(
            f"zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)), (p, q) -> {term})"
        )

    area = sum_over_edges("(p[0] + q[0] - 2 * ring[0][0]) * (q[1] - p[1]) / 2")
    length = sum_over_edges("hypot(q[0] - p[0], q[1] - p[1])")
    sorted_rings = f"sort_array(transform(rings, ring -> struct({area} AS area, {length} AS length, ring AS ring)), false)"
    box_fields = {
        f"{axis}{bound}": f"array_{bound}(transform(ring, p -> p[{i}]))"
        for bound in ("min", "max")
        for i, axis in enumerate("xy")
    }
    patch_rings = materialize(boundaries).select(
        *_DISSOLVE_KEYS, "patch", *named(rings=sorted_rings)
    )
    rings = (
        patch_rings.select("*", *named(has_holes="array_min(rings.area) < 0"))
        .select("*", posexplode("rings"))
        .select(
            *_DISSOLVE_KEYS,
            "patch",
            "has_holes",
            "col.*",
            *named(ring_id="struct(patch, pos)", largest="struct(patch, 0 AS pos)"),
        )
    )
    return materialize(
        rings.where("area != 0").withColumns(
            to_column_map(box=make_struct(**box_fields), corner="slice(ring, 1, 2)")
        )
    )


def _find_enclosing_shells(rings: DataFrame) -> DataFrame:
    """Map each hole's ``ring_id`` to the smallest shell in its patch that contains it."""
    x, y = (f"(ring[0][{axis}] + ring[1][{axis}]) / 2" for axis in (0, 1))
    holes = rings.where("area < 0").select(
        "ring_id", "patch", *named(box=make_struct(xmin=x, ymin=y, xmax=x, ymax=y))
    )
    # The largest shell is the default, so skip it to avoid scanning its long boundary once per hole.
    shells = rings.where("area > 0 AND ring_id != largest")
    contained = join_intersecting_boxes(holes, shells, CELL_M, ["patch"]).where(
        contains(array(array("right.ring")), "left.box.xmin", "left.box.ymin")
    )
    return contained.groupBy("left.ring_id").agg(*named(host="max(right.ring_id)"))


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, number) -> total + number)"


def _explode_polygons(shapes: DataFrame) -> DataFrame:
    """Return one row per ``polygon``, keyed by its hash, with its bounding ``box`` and directed ``edges``."""
    polygon_geom = array("rings")
    polygons = shapes.withColumn("rings", explode("geom")).select(
        *_DISSOLVE_KEYS,
        *named(
            polygon=xxhash64(*_DISSOLVE_KEYS, "rings"),
            box=bounds(polygon_geom),
            edges=oriented_edges(polygon_geom),
        ),
    )
    return materialize(polygons).where("box IS NOT NULL")


def _find_boundary_segments(polygons: DataFrame) -> DataFrame:
    """Return each polygon's uncovered edge segments in ``stretches``, as [x0, y0, x1, y1] arrays."""
    uncut_indices = "array_except(transform(edges, (edge, edge_no) -> edge_no), coalesce(cut, array()))"
    uncut_edges = f"transform({uncut_indices}, i -> array(edges[i].x0, edges[i].y0, edges[i].x1, edges[i].y1))"
    exceeds_tolerance = f"abs(s[2] - s[0]) + abs(s[3] - s[1]) > {_TOLERANCE_M}"
    segments = f"filter(concat({uncut_edges}, coalesce(remains, array())), s -> {exceeds_tolerance})"
    joined = polygons.join(
        _clip_covered_edges(polygons).hint("merge"), "polygon", "left"
    )
    return joined.select(*_DISSOLVE_KEYS, "polygon", *named(stretches=segments))


def _clip_covered_edges(polygons: DataFrame) -> DataFrame:
    """Clip the covered segments from edges that have coverage events.

    Returns one row per ``polygon``, with those edges' indices in ``cut`` and their uncovered segments in ``remains``.
    """
    with_start_event = (
        "stack(2, along, x, y, step, 0D, x0, y0, 0D) AS (along, x, y, step)"
    )
    events = _compute_coverage_events(polygons).selectExpr(
        *_EDGE_COLUMNS, with_start_event
    )
    edge_window = Window.partitionBy("polygon", "edge_no").orderBy("along", "x", "y")
    segments = events.withColumns(
        {
            "cover": F.sum("step").over(edge_window),
            "to_x": coalesce(lead("x").over(edge_window), "x1"),
            "to_y": coalesce(lead("y").over(edge_window), "y1"),
        }
    )
    uncovered = "collect_list(array(x, y, to_x, to_y)) FILTER (WHERE cover <= 0 AND (x != to_x OR y != to_y))"
    return segments.groupBy("polygon").agg(
        *named(cut="collect_set(edge_no)", remains=uncovered)
    )


def _compute_coverage_events(polygons: DataFrame) -> DataFrame:
    """Return the positions ``along`` each edge where coverage by other polygons begins (``step`` > 0) or ends.

    Events before the start of an edge are clamped to it, since they determine whether it starts covered.
    """
    side0, side1 = (f"sign(rint(aside{end} * {0.5 / _TOLERANCE_M}))" for end in (0, 1))
    crossings = (
        _join_candidate_edges(polygons)
        .select("*", *named(side0=side0, side1=side1))
        .where("side0 != side1")
    )

    def intersection_coordinate(axis: str) -> str:
        interpolated = f"other_{axis}0 + (other_{axis}1 - other_{axis}0) * try_divide(aside0, aside0 - aside1)"
        return f"""
            CASE WHEN side0 = 0 THEN other_{axis}0
                 WHEN side1 = 0 THEN other_{axis}1
                 ELSE round({interpolated}, 6) END"""

    # Two polygons may share a boundary in the same direction. The one that loses the tie-break
    # (`gives_way`) also counts polygons on its left as coverage, so the boundary is emitted only once.
    step = "if(gives_way, side0 - side1, least(side0, 0) - least(side1, 0))"
    intersections = crossings.select(
        *_EDGE_COLUMNS,
        *named(
            x=intersection_coordinate("x"), y=intersection_coordinate("y"), step=step
        ),
    )
    net_steps = (
        intersections.repartition("polygon", "edge_no")
        .groupBy(*_EDGE_COLUMNS, "x", "y")
        .agg(*named(step="sum(step)"))
    )
    distance_along = "((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)) / length"
    events = net_steps.withColumn("length", expr(_EDGE_LENGTH)).withColumn(
        "along", expr(distance_along)
    )
    start_values = {"along": "0", "x": "x0", "y": "y0"}
    return (
        events.where(f"step != 0 AND along < length - {_TOLERANCE_M}")
        .drop("length")
        .withColumns(
            {
                name: expr(f"if(along <= {_TOLERANCE_M}, {start}, {name})")
                for name, start in start_values.items()
            }
        )
    )


def _join_candidate_edges(polygons: DataFrame) -> DataFrame:
    """Pair each edge with every edge of the other polygons whose bounding box intersects its own.

    ``aside0`` and ``aside1`` are the signed distances of the other edge's endpoints from this edge's line,
    positive to the left.
    """
    neighbours = join_intersecting_boxes(
        polygons, polygons, CELL_M, _DISSOLVE_KEYS
    ).where("left.polygon != right.polygon")
    edges = neighbours.select(
        "left.polygon",
        *named(
            gives_way="left.polygon > right.polygon",
            box="right.box",
            others="right.edges",
        ),
        posexplode("left.edges").alias("edge_no", "edge"),
    ).select("*", "edge.*")
    candidates = edges.where(
        "least(x0, x1) <= box.xmax AND greatest(x0, x1) >= box.xmin"
        " AND least(y0, y1) <= box.ymax AND greatest(y0, y1) >= box.ymin"
    )
    signed_distance = "(other_y{0} - y0) * east - (other_x{0} - x0) * north"
    return (
        candidates.withColumn("length", expr(_EDGE_LENGTH))
        .select("*", *named(east="(x1 - x0) / length", north="(y1 - y0) / length"))
        .select(
            "*", inline("others").alias("other_x0", "other_y0", "other_x1", "other_y1")
        )
        .select(
            "*",
            *named(aside0=signed_distance.format(0), aside1=signed_distance.format(1)),
        )
    )
