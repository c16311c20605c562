-- Each well's valid samples and their mean per UTC year.
SELECT
    well_id,
    year(timezone('UTC', sampled_at))::INTEGER AS year,
    avg(nitrate_mg_l) AS mean,
    count(*) AS n_valid,
    count(*) FILTER (nitrate_mg_l > 50) AS n_over
FROM {{ valid_samples }}
GROUP BY ALL
