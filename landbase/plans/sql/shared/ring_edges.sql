-- The edges between `vertices`, each ring taken as closed.
SELECT
    feature_id,
    polygon_no,
    ring_no,
    vertex_no,
    x AS x0,
    y AS y0,
    coalesce(lead(x) OVER ring, first(x) OVER ring) AS x1,
    coalesce(lead(y) OVER ring, first(y) OVER ring) AS y1,
    first(x) OVER ring AS ring_x,
    first(y) OVER ring AS ring_y,
    ((x0 - ring_x) * (y1 - ring_y) - (x1 - ring_x) * (y0 - ring_y)) / 2 AS shoelace
FROM vertices
WINDOW ring AS (PARTITION BY feature_id, polygon_no, ring_no ORDER BY vertex_no)
