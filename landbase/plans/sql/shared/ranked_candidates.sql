-- The parcels of `land` that lie in their holding's dominant parish, the seat first.
SELECT
    *,
    row_number() OVER (
        PARTITION BY variant, holding_id ORDER BY uaa_ha DESC, area_ha DESC NULLS LAST, parcel_id
    ) AS seat_rank
FROM land
JOIN {{ ranked_parishes }} USING (variant, holding_id, parish)
WHERE parish_rank = 1
