-- The ten holdings that farm most land in each municipality.
WITH farming AS (
    SELECT municipality, holding_id, sum(uaa_ha) AS ha, count(*) AS n_parcels
    FROM {{ integrated_land }}
    WHERE municipality IS NOT NULL
    GROUP BY municipality, holding_id
    HAVING ha > 0
)
SELECT
    municipality,
    row_number() OVER (PARTITION BY municipality ORDER BY ha DESC, holding_id)::INTEGER AS size_rank,
    holding_id,
    ha::DOUBLE AS uaa_ha,
    farming.n_parcels,
    ha::DOUBLE / sum(ha) OVER (PARTITION BY municipality)::DOUBLE * 100 AS share_pct,
    coalesce(seat_municipality = municipality, false) AS seated_here
FROM farming
JOIN {{ integrated_baseline }} USING (holding_id)
QUALIFY size_rank <= 10
