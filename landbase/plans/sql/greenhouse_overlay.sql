-- Each sound greenhouse's parcel, and whether that parcel declares protected crops.
WITH outlines AS (SELECT * FROM {{ sound_edges }}),
pairs AS (
    SELECT *
    FROM {{ meeting_shapes }}
    WHERE layer_a = 'greenhouses' AND (layer_b = 'parcels' OR id_a = id_b)
),
measured AS (SELECT id_a AS greenhouse_id, * FROM pairs LEFT JOIN {{ shared_areas }} USING (pair)),
tied AS (
    SELECT *
    FROM measured
    JOIN {{ clean_records }} ON layer_b = 'parcels' AND objectid = id_b
    WHERE overlap_m2 > 1 AND parcel_id IS NOT NULL
    QUALIFY overlap_m2 >= max(overlap_m2) OVER (PARTITION BY greenhouse_id) - 0.001
),
hosts AS (SELECT * FROM tied QUALIFY objectid = min(objectid) OVER (PARTITION BY greenhouse_id)),
declaring AS (
    SELECT parcel_id
    FROM {{ subparcel_records }}
    WHERE land_cover IN (SELECT cover_label FROM cover_classes WHERE crop_group = 'protected')
)
SELECT
    greenhouse_id,
    coalesce(itself.overlap_m2, 0) AS footprint_m2,
    objectid,
    holding_id,
    hosts.overlap_m2,
    CASE
        WHEN objectid IS NULL THEN 'unregistered'
        WHEN parcel_id IN (SELECT parcel_id FROM declaring) THEN 'declared'
        ELSE 'undeclared'
    END AS status
FROM measured AS itself
LEFT JOIN hosts USING (greenhouse_id)
WHERE itself.layer_b = 'greenhouses'
