-- The records whose shape contains each well, by counting the edges to the east of it.
WITH shapes AS (
    SELECT objectid AS feature_id, geom
    FROM parcels
    ANTI JOIN {{ geometry_faults }} ON layer = 'parcels' AND feature_id = objectid
),
in_rings AS (
    SELECT well_id, feature_id AS objectid, polygon_no, ring_no
    FROM {{ located_wells }}
    JOIN {{ edges_in_degrees }} ON least(y0, y1) <= lat AND lat < greatest(y0, y1)
    WHERE lon < x0 + (lat - y0) / (y1 - y0) * (x1 - x0)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
standing AS (
    SELECT DISTINCT well_id, objectid
    FROM in_rings
    GROUP BY well_id, objectid, polygon_no
    HAVING max(ring_no) = 0
)
SELECT well_id, objectid, parcel_id, holding_id, decnif_num = holding_id AS own_land
FROM wells
LEFT JOIN standing USING (well_id)
LEFT JOIN {{ clean_records }} USING (objectid)
