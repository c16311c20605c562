-- The keyed records of the editions before 2026.
SELECT *, trim(itemid, {{ white_space }}) AS parcel_id
FROM past_parcels
WHERE edition < 2026 AND itemid IS NOT NULL
