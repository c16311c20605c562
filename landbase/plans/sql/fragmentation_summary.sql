-- Parishes per holding, over the holdings that have any.
WITH spread AS (SELECT nullif(n_parishes, 0) AS n FROM {{ holding_fragmentation }})
SELECT
    count(n) AS n_holdings,
    avg(n) AS mean_parishes,
    max(n) AS max_parishes,
    count(*) FILTER (n = 1) / nullif(n_holdings, 0) * 100 AS single_parish_pct,
    count(*) - n_holdings AS n_without_parish
FROM spread
