-- Each held parcel's UAA, shared among the cells of 250 metres by the area that its shape has in each.
WITH drawn AS MATERIALIZED (
    SELECT parcel_id, shape, polygon_no, ring_no, x0, y0, x1, y1
    FROM {{ sound_edges }}
    JOIN {{ clean_records }} ON layer = 'parcels' AND objectid = id
    QUALIFY objectid = min(objectid) OVER (PARTITION BY parcel_id)
),
boxes AS (
    SELECT
        parcel_id, shape,
        range(floor(min(x0) / 250)::BIGINT, floor(max(x0) / 250)::BIGINT + 1) AS across,
        range(floor(min(y0) / 250)::BIGINT, floor(max(y0) / 250)::BIGINT + 1) AS upwards
    FROM drawn
    GROUP BY ALL
),
pairs AS MATERIALIZED (
    SELECT
        row_number() OVER (ORDER BY shape, cell_x, cell_y) AS pair,
        parcel_id, cell_x, cell_y, shape AS shape_a, -pair AS shape_b,
        250.0::DOUBLE * cell_x AS west, west + 250 AS east, 250.0::DOUBLE * cell_y AS south, south + 250 AS north
    FROM boxes, unnest(across) AS columns_of(cell_x), unnest(upwards) AS rows_of(cell_y)
),
outlines AS (
    SELECT * EXCLUDE (parcel_id) FROM drawn
    UNION ALL
    SELECT shape_b, 0, 0, west, unnest([south, north]), east, unnest([south, north]) FROM pairs
),
pieces AS (
    SELECT parcel_id, cell_x, cell_y, overlap_m2, overlap_m2 / sum(overlap_m2) OVER (PARTITION BY parcel_id) AS share
    FROM pairs
    JOIN {{ shared_areas }} USING (pair)
    WHERE overlap_m2 > 1
)
SELECT
    cell_x,
    cell_y,
    count(*) AS n_parcels,
    count(DISTINCT holding_id) AS n_holdings,
    sum(uaa_ha::DOUBLE * coalesce(share, 1)) AS uaa_ha,
    sum(overlap_m2) / 10000 AS drawn_ha
FROM {{ registry_land }}
LEFT JOIN pieces USING (parcel_id)
WHERE holding_id IS NOT NULL
GROUP BY ALL
