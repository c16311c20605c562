-- Totals expanded from the sample, stratum by stratum, beside those of the whole frame.
WITH last_results AS (
    SELECT well_id, last(nitrate_mg_l ORDER BY sampled_at, sample_id) AS nitrate_mg_l
    FROM {{ valid_samples }}
    GROUP BY well_id
),
owners AS (
    SELECT decnif_num AS holding_id, 1 AS has_well, (max(nitrate_mg_l) > 50)::INT AS over_limit
    FROM wells
    LEFT JOIN last_results USING (well_id)
    GROUP BY decnif_num
),
indicators AS (SELECT unnest(['uaa_ha', 'has_well', 'over_limit']) AS indicator),
measured AS (
    SELECT
        holding_id, seat_municipality, source, indicator,
        coalesce(CASE indicator WHEN 'uaa_ha' THEN uaa_ha WHEN 'has_well' THEN has_well ELSE over_limit END, 0) AS amount
    FROM {{ integrated_baseline }}
    LEFT JOIN owners USING (holding_id)
    CROSS JOIN indicators
),
strata AS (
    SELECT
        measured.seat_municipality, measured.source, indicator,
        count(weight) AS n,
        sum(weight * amount) AS estimate,
        count(*) * (count(*) - count(weight)) / count(weight)
            * coalesce(var_samp(amount) FILTER (weight IS NOT NULL), 0) AS variance,
        sum(amount) AS total
    FROM measured
    LEFT JOIN {{ survey_sample }} USING (holding_id)
    GROUP BY ALL
),
levels AS (
    SELECT 'municipality' AS level, * FROM strata
    UNION ALL BY NAME
    SELECT 'zone' AS level, * EXCLUDE (seat_municipality) FROM indicators LEFT JOIN strata USING (indicator)
)
SELECT
    level, seat_municipality, indicator,
    coalesce(sum(n), 0)::BIGINT AS n_sampled,
    coalesce(sum(estimate), 0) AS estimate,
    if(sqrt(sum(variance)) >= 1e-6, sqrt(sum(variance)), 0) AS std_error,
    coalesce(sum(total), 0) AS frame_total
FROM levels
GROUP BY ALL
