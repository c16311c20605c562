-- The undirected edges of `shapes`: two different finite vertices that follow each other in a ring.
SELECT DISTINCT feature_id AS objectid, list_sort([here, there]) AS edge
FROM (
    SELECT
        feature_id,
        CASE WHEN isfinite(x) AND isfinite(y) THEN [x, y] END AS here,
        lead(here) OVER (PARTITION BY feature_id, polygon_no, ring_no ORDER BY vertex_no) AS there
    FROM {{ shape_vertices }}
)
WHERE here != there
