-- The parish that holds most of each holding's farmed area.
SELECT holding_id, seat_parish, seat_parish_uaa_ha, seat_parish_area_ha, seat_parish_n_parcels
FROM {{ holding_baseline }}
WHERE seat_parish IS NOT NULL
