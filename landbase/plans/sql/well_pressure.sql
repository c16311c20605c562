-- Each well's mean nitrate beside the land within 500 metres.
WITH sites AS (SELECT * FROM {{ located_wells }}),
journeys AS (
    SELECT well_id, sites.lon, sites.lat, land.lon AS far_lon, land.lat AS far_lat, holding_id, source, uaa_ha
    FROM sites
    JOIN {{ integrated_land }} AS land ON land.lat BETWEEN sites.lat - 0.005 AND sites.lat + 0.005
),
nearby AS (SELECT * FROM {{ distances }} WHERE metres <= 500),
sampled AS (
    SELECT well_id, count(*) AS n_valid, avg(nitrate_mg_l) AS mean_nitrate
    FROM {{ valid_samples }}
    GROUP BY well_id
)
SELECT
    well_id,
    count(holding_id) AS n_parcels,
    count(DISTINCT holding_id) AS n_holdings,
    coalesce(sum(uaa_ha), 0)::DOUBLE AS uaa_ha,
    sum(if(source = 'platform', uaa_ha, 0))::DOUBLE AS platform_uaa_ha,
    coalesce(n_valid, 0) AS n_samples,
    mean_nitrate
FROM sites
LEFT JOIN nearby USING (well_id)
LEFT JOIN sampled USING (well_id)
GROUP BY well_id, n_valid, mean_nitrate
