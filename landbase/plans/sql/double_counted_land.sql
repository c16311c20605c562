-- The plots of platform-only holdings that stand in the sound shape of a held parcel.
WITH plots AS (SELECT * FROM {{ integrated_land }} WHERE source = 'platform'),
shapes AS (
    SELECT objectid AS feature_id, geom
    FROM parcels
    ANTI JOIN {{ geometry_faults }} ON layer = 'parcels' AND feature_id = objectid
    WHERE itemid IS NOT NULL AND decnif_num IS NOT NULL
),
in_rings AS (
    SELECT holding_id, parcel_id, feature_id AS objectid, polygon_no, ring_no
    FROM plots
    JOIN {{ edges_in_degrees }} ON least(y0, y1) <= lat AND lat < greatest(y0, y1)
    WHERE lon < x0 + (lat - y0) / (y1 - y0) * (x1 - x0)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
standing AS (
    SELECT DISTINCT holding_id, parcel_id, decnif_num
    FROM in_rings
    JOIN parcels USING (objectid)
    GROUP BY holding_id, parcel_id, decnif_num, objectid, polygon_no
    HAVING max(ring_no) = 0
),
hosts AS (
    SELECT holding_id, decnif_num, count(*) AS n_shared
    FROM standing
    GROUP BY holding_id, decnif_num
    QUALIFY row_number() OVER (PARTITION BY holding_id ORDER BY count(*) DESC, decnif_num) = 1
),
marked AS (SELECT *, parcel_id IN (SELECT parcel_id FROM standing) AS is_covered FROM plots)
SELECT
    holding_id,
    count(*) AS n_plots,
    count(lon) AS n_located,
    sum(marked.uaa_ha)::DOUBLE AS uaa_ha,
    count(*) FILTER (is_covered) AS n_on_registry,
    coalesce(sum(marked.uaa_ha) FILTER (is_covered), 0)::DOUBLE AS doubled_uaa_ha,
    min(decnif_num) AS registry_holding_id,
    coalesce(min(n_shared), 0) AS n_shared_plots
FROM marked
LEFT JOIN hosts USING (holding_id)
GROUP BY holding_id
