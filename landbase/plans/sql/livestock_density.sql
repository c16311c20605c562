-- Livestock at each keeper's seat, against the farmed area of all holdings seated there.
WITH seated AS (
    SELECT
        holding_id,
        seat_municipality,
        seat_parish,
        sum(uaa_ha::DECIMAL(24, 8)) OVER (PARTITION BY seat_municipality, seat_parish)::DOUBLE AS ha
    FROM {{ integrated_baseline }}
    WHERE seat_parish IS NOT NULL
)
SELECT
    ref_year,
    seat_municipality,
    seat_parish,
    count(DISTINCT holding_id) AS n_keepers,
    sum(units) AS livestock_units,
    ha AS uaa_ha,
    CASE WHEN ha > 0 THEN livestock_units / ha END AS units_per_ha
FROM {{ counted_declarations }}
LEFT JOIN seated USING (holding_id)
GROUP BY ref_year, seat_municipality, seat_parish, ha
