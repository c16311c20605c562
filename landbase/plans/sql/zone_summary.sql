-- The registry baseline in one row.
SELECT
    count(*) AS n_holdings,
    count(*) FILTER (uaa_ha > 0) AS n_with_uaa,
    sum(uaa_ha::DECIMAL(24, 8))::DOUBLE / count(*) AS mean_uaa_ha,
    max(uaa_ha) AS max_uaa_ha,
    coalesce(sum(uaa_ha::DECIMAL(24, 8)), 0)::DOUBLE AS total_uaa_ha,
    coalesce(sum(area_ha::DECIMAL(24, 8)), 0)::DOUBLE AS total_area_ha,
    avg(uaa_pct) AS mean_uaa_pct
FROM {{ holding_baseline }}
