-- The vertices of `shapes`. A shape is drawn if each of its vertices has two finite numbers.
WITH listed AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) - 1 AS vertex_no, unnest(ring) AS vertex
    FROM {{ shape_rings }}
)
SELECT
    * EXCLUDE (vertex),
    vertex[1] AS x,
    vertex[2] AS y,
    bool_and(coalesce(isfinite(x) AND isfinite(y), false)) OVER (PARTITION BY feature_id) AS is_drawn
FROM listed
