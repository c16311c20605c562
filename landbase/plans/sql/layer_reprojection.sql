-- Every vertex of the loaded parcel lines in a known coordinate system, in degrees.
WITH shapes AS (
    SELECT line_id AS feature_id, epsg, geom
    FROM {{ checked_lines }}
    WHERE layer = 'parcels' AND epsg IN (3763, 32629, 4326)
),
points AS (SELECT * EXCLUDE (geom) FROM {{ shape_vertices }} JOIN shapes USING (feature_id))
SELECT feature_id AS line_id, COLUMNS('_no$')::INTEGER, lon, lat FROM {{ points_in_degrees }}
