-- Runs of two or more consecutive valid samples above 50 mg/l.
WITH runs AS (
    SELECT
        *,
        count(*) FILTER (nitrate_mg_l <= 50) OVER in_time AS run,
        lead(sample_id) OVER in_time IS NULL AS is_last
    FROM {{ valid_samples }}
    WINDOW in_time AS (PARTITION BY well_id ORDER BY sampled_at, sample_id)
)
SELECT
    well_id,
    first(sample_id ORDER BY sampled_at, sample_id) AS first_sample_id,
    min(sampled_at) AS started_at,
    max(sampled_at) AS ended_at,
    count(*) AS n_samples,
    max(nitrate_mg_l) AS peak_mg_l,
    bool_or(is_last) AS is_open,
    decnif_num AS holding_id
FROM runs
JOIN wells USING (well_id)
WHERE nitrate_mg_l > 50
GROUP BY well_id, decnif_num, run
HAVING n_samples >= 2
