-- The tenth of each stratum, and at least two holdings, with the smallest tickets.
SELECT
    holding_id,
    seat_municipality,
    source,
    count(*) OVER (PARTITION BY seat_municipality, source) AS stratum_size,
    least(stratum_size, greatest((stratum_size + 9) // 10, 2)) AS sample_size,
    stratum_size / sample_size AS weight
FROM {{ integrated_baseline }}
QUALIFY sample_size >= row_number() OVER (
    PARTITION BY seat_municipality, source ORDER BY sha256('2026:' || holding_id)
)
