-- The baseline from each key's first record only, with nothing borrowed for the seat.
WITH land AS (
    SELECT
        records.* REPLACE (area_ha::DECIMAL(38, 8) AS area_ha),
        coalesce(farmed_ha, 0) AS uaa_ha,
        coalesce(n_numbered, 0) AS n_subparcels,
        coalesce(n_eligible, 0) AS n_uaa_subparcels,
        'strict' AS variant
    FROM {{ parcel_records }} AS records
    LEFT JOIN {{ cover_per_key }} USING (parcel_id)
    WHERE parcel_id IS NOT NULL
    QUALIFY objectid = min(objectid) OVER (PARTITION BY parcel_id)
)
SELECT
    holdings.* EXCLUDE (seat_municipality, variant) REPLACE (
        land.parcel_label AS seat_parcel_label,
        land.area_ha::DOUBLE AS seat_parcel_area_ha,
        land.lat AS lat,
        land.lon AS lon
    )
FROM {{ holdings_of_land }} AS holdings
LEFT JOIN land ON land.parcel_id = holdings.seat_parcel_id
