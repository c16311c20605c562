-- The edges of the drawn `shapes`.
WITH vertices AS (SELECT * FROM {{ shape_vertices }} WHERE is_drawn)
SELECT * FROM {{ ring_edges }}
