-- The pairs of shapes in `outlines` whose bounding boxes overlap, each shape with itself included.
WITH boxes AS (
    SELECT shape, layer, id, min(x0) AS west, max(x0) AS east, min(y0) AS south, max(y0) AS north
    FROM outlines
    GROUP BY ALL
)
SELECT
    a.shape AS shape_a, a.layer AS layer_a, a.id AS id_a,
    b.shape AS shape_b, b.layer AS layer_b, b.id AS id_b,
    greatest(a.west, b.west) AS west,
    least(a.east, b.east) AS east,
    row_number() OVER (ORDER BY a.shape, b.shape) AS pair
FROM boxes AS a
JOIN boxes AS b ON a.west < b.east AND b.west < a.east AND a.south < b.north AND b.south < a.north
