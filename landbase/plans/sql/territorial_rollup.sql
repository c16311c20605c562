-- Totals per parish, per municipality and for the zone.
SELECT
    CASE grouping(municipality, parish) WHEN 0 THEN 'parish' WHEN 1 THEN 'municipality' ELSE 'zone' END
        AS level,
    municipality,
    parish,
    coalesce(sum(uaa_ha), 0)::DOUBLE AS uaa_ha,
    coalesce(sum(area_ha), 0)::DOUBLE AS area_ha,
    count(*) AS n_parcels,
    coalesce(sum(n_subparcels), 0)::BIGINT AS n_subparcels,
    coalesce(sum(n_uaa_subparcels), 0)::BIGINT AS n_uaa_subparcels,
    count(DISTINCT holding_id) AS n_holdings
FROM {{ integrated_land }}
GROUP BY ROLLUP (municipality, parish)
