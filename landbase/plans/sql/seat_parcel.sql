-- Each holding's seat parcel.
WITH land AS (SELECT *, 'registry' AS variant FROM {{ registry_land }})
SELECT
    holding_id, seat_parcel_id, seat_parcel_uaa_ha, seat_municipality,
    seat_parcel_label, seat_parcel_area_ha, lat, lon
FROM {{ holdings_of_land }}
WHERE seat_parcel_id IS NOT NULL
