-- Quantiles and Gini index of farmed area per seat municipality and source.
SELECT
    seat_municipality,
    source,
    count(*) AS n_holdings,
    count(*) FILTER (uaa_ha < 1) AS n_under_1_ha,
    quantile_cont(uaa_ha, 0.25) AS p25_ha,
    quantile_cont(uaa_ha, 0.5) AS median_ha,
    quantile_cont(uaa_ha, 0.75) AS p75_ha,
    quantile_cont(uaa_ha, 0.9) AS p90_ha,
    sum(list_sum([abs(uaa_ha - peer) FOR peer IN peers])) / (2 * n_holdings * sum(uaa_ha)) AS gini
FROM (
    SELECT *, list(uaa_ha) OVER (PARTITION BY seat_municipality, source) AS peers
    FROM {{ integrated_baseline }}
    WHERE uaa_ha > 0
)
GROUP BY seat_municipality, source
