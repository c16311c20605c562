-- The faults of parcel and greenhouse shapes.
(
    WITH shapes AS (SELECT objectid AS feature_id, geom FROM parcels)
    SELECT 'parcels' AS layer, * FROM {{ shape_faults }}
)
UNION ALL
(
    WITH shapes AS (SELECT greenhouse_id AS feature_id, geom FROM greenhouses)
    SELECT 'greenhouses' AS layer, * FROM {{ shape_faults }}
)
