-- The parts of each record's exported shape. A faulty shape is not exported, nor is an empty polygon.
WITH exported AS (
    SELECT
        objectid,
        decnif_num AS holding_id,
        if(feature_id IS NULL, list_filter(geom, lambda polygon: len(polygon) > 0), []) AS polygons
    FROM parcels
    LEFT JOIN (SELECT DISTINCT feature_id FROM {{ geometry_faults }} WHERE layer = 'parcels') ON feature_id = objectid
)
SELECT
    objectid,
    holding_id,
    len(polygons)::INTEGER AS n_polygons,
    len(flatten(polygons))::INTEGER AS n_rings,
    len(flatten(flatten(polygons)))::INTEGER AS n_vertices
FROM exported
