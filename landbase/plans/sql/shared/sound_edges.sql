-- The edges of the parcel and greenhouse shapes that have no fault.
WITH shapes AS (
    SELECT {layer: layer, id: feature_id} AS feature_id, geom
    FROM (
        SELECT 'parcels' AS layer, objectid AS feature_id, geom FROM parcels
        UNION ALL
        SELECT 'greenhouses', greenhouse_id, geom FROM greenhouses
    )
    ANTI JOIN {{ geometry_faults }} USING (layer, feature_id)
)
SELECT
    dense_rank() OVER (ORDER BY feature_id) AS shape,
    feature_id.*,
    polygon_no, ring_no, x0, y0, x1, y1
FROM {{ edges_in_metres }}
