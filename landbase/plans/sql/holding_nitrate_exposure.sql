-- Each holding's land by year, against the nitrate of the wells within 500 metres of each parcel.
WITH journeys AS (
    SELECT
        source, parcel_id, holding_id, uaa_ha, well_id,
        land.lon, land.lat, sites.lon AS far_lon, sites.lat AS far_lat
    FROM {{ integrated_land }} AS land
    JOIN {{ located_wells }} AS sites ON land.lat BETWEEN sites.lat - 0.005 AND sites.lat + 0.005
),
estimates AS (
    SELECT
        year AS sample_year, source, parcel_id, holding_id, uaa_ha,
        sum(mean / greatest(metres, 1) ^ 2) / sum(1 / greatest(metres, 1) ^ 2) AS estimate
    FROM {{ distances }}
    JOIN {{ yearly_nitrate }} USING (well_id)
    WHERE metres <= 500
    GROUP BY ALL
)
SELECT
    sample_year,
    holding_id,
    count(*) AS n_estimated,
    sum(uaa_ha)::DOUBLE AS estimated_uaa_ha,
    sum(if(estimate - 50 > 1e-9, uaa_ha, 0))::DOUBLE AS over_limit_uaa_ha,
    max(estimate) AS max_mg_l,
    sum(uaa_ha::DOUBLE * estimate) FILTER (uaa_ha > 0) / (sum(uaa_ha) FILTER (uaa_ha > 0))::DOUBLE AS mean_mg_l
FROM estimates
GROUP BY ALL
