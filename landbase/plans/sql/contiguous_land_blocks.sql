-- Each holding's records, grouped into blocks by the edges that they share.
WITH shapes AS (SELECT objectid AS feature_id, geom FROM parcels),
held AS (SELECT * FROM {{ clean_records }} WHERE holding_id IS NOT NULL),
steps AS (
    SELECT
        feature_id AS objectid,
        CASE WHEN isfinite(x) AND isfinite(y) THEN [x, y] END AS here,
        lead(here) OVER (PARTITION BY feature_id, polygon_no, ring_no ORDER BY vertex_no) AS there
    FROM {{ shape_vertices }}
),
borders AS (
    SELECT objectid, holding_id, list_sort([here, there]) AS edge
    FROM steps
    JOIN held USING (objectid)
    WHERE here != there
),
links AS (
    SELECT DISTINCT one.objectid AS a, other.objectid AS b
    FROM borders AS one
    JOIN borders AS other USING (holding_id, edge)
)
SELECT
    objectid,
    holding_id,
    coalesce(smallest, objectid) AS block_id,
    count(*) OVER block AS block_records,
    coalesce(sum(area_ha::DECIMAL(24, 8)) OVER block, 0)::DOUBLE AS block_area_ha
FROM held
LEFT JOIN {{ linked_groups }} ON node = objectid
WINDOW block AS (PARTITION BY coalesce(smallest, objectid))
