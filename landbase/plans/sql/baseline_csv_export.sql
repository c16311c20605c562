-- The baseline as it reads back from CSV, where empty text cannot be told from null.
SELECT * REPLACE (
    nullif(holding_name, '') AS holding_name,
    nullif(seat_parish, '') AS seat_parish,
    nullif(seat_parcel_id, '') AS seat_parcel_id,
    nullif(seat_parcel_label, '') AS seat_parcel_label
)
FROM {{ holding_baseline }}
