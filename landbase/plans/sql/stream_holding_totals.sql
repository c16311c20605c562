-- Each holding's totals and dominant parish after all edits.
WITH land AS (SELECT *, 'updated' AS variant FROM {{ updated_land }})
SELECT holding_id, n_parcels, uaa_ha, area_ha, seat_parish FROM {{ holdings_of_land }}
