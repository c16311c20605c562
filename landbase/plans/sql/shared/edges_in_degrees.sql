-- The edges of the drawn `shapes` after conversion from EPSG:3763 to degrees.
WITH points AS MATERIALIZED (SELECT *, 3763 AS epsg FROM {{ shape_vertices }} WHERE is_drawn),
vertices AS (SELECT * REPLACE (lon AS x, lat AS y) FROM {{ points_in_degrees }})
SELECT * FROM {{ ring_edges }}
