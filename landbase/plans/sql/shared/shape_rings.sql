-- The rings of `shapes` (feature_id, geom), numbered from 0.
WITH polygons AS (
    SELECT feature_id, generate_subscripts(geom, 1) - 1 AS polygon_no, unnest(geom) AS rings
    FROM shapes
)
SELECT feature_id, polygon_no, generate_subscripts(rings, 1) - 1 AS ring_no, unnest(rings) AS ring
FROM polygons
