-- A row for each of `shapes` and each fault that it has.
WITH listed AS (SELECT * FROM {{ shape_vertices }}),
edges AS (SELECT * FROM {{ edges_in_metres }}),
rings AS (
    SELECT
        feature_id,
        count(x) AS n_listed,
        count(DISTINCT [x, y]) AS n_distinct,
        arg_min([x, y], vertex_no) != arg_max([x, y], vertex_no) AS is_open
    FROM {{ shape_rings }}
    LEFT JOIN listed USING (feature_id, polygon_no, ring_no)
    WHERE feature_id IN (SELECT feature_id FROM edges)
    GROUP BY feature_id, polygon_no, ring_no
)
SELECT feature_id, 'missing' AS fault FROM shapes ANTI JOIN listed USING (feature_id)
UNION
SELECT feature_id, 'bad_vertex' FROM listed WHERE NOT is_drawn
UNION
SELECT feature_id, 'too_few_points' FROM rings WHERE n_listed < 4 OR n_distinct < 3
UNION
SELECT feature_id, 'open_ring' FROM rings WHERE is_open
UNION
SELECT feature_id, 'self_crossing'
FROM edges AS a
JOIN edges AS b USING (feature_id, polygon_no, ring_no)
WHERE sign((a.x1 - a.x0) * (b.y0 - a.y0) - (a.y1 - a.y0) * (b.x0 - a.x0))
        * sign((a.x1 - a.x0) * (b.y1 - a.y0) - (a.y1 - a.y0) * (b.x1 - a.x0)) < 0
    AND sign((b.x1 - b.x0) * (a.y0 - b.y0) - (b.y1 - b.y0) * (a.x0 - b.x0))
        * sign((b.x1 - b.x0) * (a.y1 - b.y0) - (b.y1 - b.y0) * (a.x1 - b.x0)) < 0
