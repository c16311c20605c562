-- The well nearest to each seat; the smallest id among those within a millimetre of that.
WITH placed AS (SELECT holding_id, lon, lat FROM {{ located_seats }}),
sites AS (SELECT list(site) FROM {{ located_wells }} AS site),
journeys AS (
    SELECT *, site.lon AS far_lon, site.lat AS far_lat
    FROM (SELECT *, unnest((SELECT * FROM sites)) AS site FROM placed)
),
tied AS (
    SELECT holding_id, site.well_id, site.decnif_num, metres
    FROM {{ distances }}
    QUALIFY metres <= min(metres) OVER (PARTITION BY holding_id) + 0.001
)
SELECT
    holding_id,
    min(well_id) AS well_id,
    arg_min(metres, well_id) AS distance_m,
    arg_min(coalesce(decnif_num = holding_id, false), well_id) AS own_well
FROM placed
LEFT JOIN tied USING (holding_id)
GROUP BY holding_id
