-- Every edition's sub-parcels, with exact areas.
WITH listed AS (
    SELECT edition, parcel_id, piece.ocsolo AS land_cover, piece.areaha
    FROM (SELECT edition, parcel_id, unnest(pieces) AS piece FROM {{ archived_records }})
    UNION ALL
    SELECT 2026, parcel_id, land_cover, sub_area_ha FROM {{ subparcel_records }}
)
SELECT edition, parcel_id, land_cover, if(isfinite(areaha), areaha, 0)::DECIMAL(24, 8) AS ha
FROM listed
