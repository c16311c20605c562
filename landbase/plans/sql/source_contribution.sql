-- The holdings and farmed area that each source contributes.
WITH totals AS (
    SELECT source, count(DISTINCT holding_id) AS n_holdings, coalesce(sum(uaa_ha), 0) AS ha
    FROM (VALUES ('registry'), ('platform')) AS sources (source)
    LEFT JOIN {{ integrated_land }} USING (source)
    GROUP BY source
)
SELECT
    source,
    n_holdings,
    ha::DOUBLE AS uaa_ha,
    round_even(n_holdings / nullif(sum(n_holdings) OVER (), 0) * 100 * 10, 0) / 10 AS holdings_pct,
    round_even(uaa_ha / nullif(sum(ha) OVER (), 0)::DOUBLE * 100 * 10, 0) / 10 AS uaa_pct
FROM totals
