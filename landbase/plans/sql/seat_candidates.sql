-- The parcels in each holding's dominant parish, the seat first.
WITH land AS (SELECT *, 'registry' AS variant FROM {{ registry_land }})
SELECT
    holding_id, parish, parcel_id, parcel_label,
    uaa_ha::DOUBLE AS uaa_ha, area_ha::DOUBLE AS area_ha,
    lat, lon, seat_rank::INTEGER AS seat_rank
FROM {{ ranked_candidates }}
