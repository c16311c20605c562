-- The area common to each of `pairs` of `outlines`, summed over upright strips in which no edge
-- ends or crosses. Going up a strip, each edge enters or leaves its ring.
WITH sides AS (
    SELECT *, (y1 - y0) / (x1 - x0) AS slope, least(x0, x1) AS low_x, greatest(x0, x1) AS high_x
    FROM (SELECT pair, west, east, unnest([1, 2]) AS side, unnest([shape_a, shape_b]) AS shape FROM pairs)
    JOIN outlines USING (shape)
    WHERE x0 != x1 AND low_x < east AND high_x > west
),
cuts AS (
    SELECT pair, unnest([greatest(low_x, west), least(high_x, east)]) AS x FROM sides
    UNION
    SELECT pair, a.x0 + (b.y0 + b.slope * (a.x0 - b.x0) - a.y0) / (a.slope - b.slope) AS x
    FROM sides AS a
    JOIN sides AS b USING (pair)
    WHERE a.slope < b.slope
        AND x > greatest(a.low_x, b.low_x, a.west)
        AND x < least(a.high_x, b.high_x, a.east)
),
strips AS (SELECT pair, x, lead(x) OVER (PARTITION BY pair ORDER BY x) AS next_x FROM cuts),
met AS (
    SELECT
        pair, x, side, polygon_no, ring_no,
        next_x - x AS width,
        y0 + slope * (x + width / 2 - x0) AS y,
        row_number() OVER (PARTITION BY pair, x ORDER BY y) AS turn
    FROM strips
    JOIN sides USING (pair)
    WHERE low_x <= x AND next_x <= high_x
),
in_rings AS (
    SELECT *, if(count(*) OVER ring % 2 = 1, 1, -1) AS step
    FROM met
    WINDOW ring AS (PARTITION BY pair, x, side, polygon_no, ring_no ORDER BY turn)
),
in_polygons AS (
    SELECT *, (sum(if(ring_no = 0, step, -step)) OVER polygon = 1)::INTEGER AS inside
    FROM in_rings
    WINDOW polygon AS (PARTITION BY pair, x, side, polygon_no ORDER BY turn)
),
entries AS (
    SELECT *, inside - lag(inside, 1, 0) OVER polygon AS entered
    FROM in_polygons
    WINDOW polygon AS (PARTITION BY pair, x, side, polygon_no ORDER BY turn)
),
in_both AS (
    SELECT pair, width * (lead(y) OVER strip - y) AS m2
    FROM entries
    WINDOW strip AS (PARTITION BY pair, x ORDER BY turn)
    QUALIFY sum(if(side = 1, entered, 0)) OVER strip > 0 AND sum(if(side = 2, entered, 0)) OVER strip > 0
)
SELECT pair, sum(m2) AS overlap_m2 FROM in_both GROUP BY pair
