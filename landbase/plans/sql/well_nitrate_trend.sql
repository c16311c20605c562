-- Each well's latest yearly mean, its exceedances and the Theil-Sen slope of its yearly means.
WITH yearly AS (SELECT * FROM {{ yearly_nitrate }}),
slopes AS (
    SELECT well_id, median((later.mean - earlier.mean) / (later.year - earlier.year)) AS slope
    FROM yearly AS later
    JOIN yearly AS earlier USING (well_id)
    WHERE earlier.year < later.year
    GROUP BY well_id
)
SELECT
    well_id,
    sum(n_valid)::BIGINT AS n_samples,
    sum(n_over)::BIGINT AS n_over_limit,
    count(*)::INTEGER AS n_years,
    max(year) AS latest_year,
    arg_max(mean, year) AS latest_mean,
    CASE WHEN n_years >= 3 THEN if(abs(slope) < 1e-9, 0, slope) END AS trend_per_year
FROM yearly
LEFT JOIN slopes USING (well_id)
GROUP BY well_id, slope
