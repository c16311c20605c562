-- Each sub-parcel beside each of its parcel records, and whether it counted as farmed.
SELECT
    records.objectid AS parcel_objectid,
    pieces.objectid AS sub_objectid,
    parcel_id,
    holding_id,
    land_cover,
    sub_area_ha,
    coalesce(is_uaa, false) AS is_uaa,
    CASE WHEN is_uaa THEN sub_area_ha ELSE 0 END AS sub_uaa_ha
FROM {{ clean_records }} AS records
LEFT JOIN {{ subparcel_records }} AS pieces USING (parcel_id)
WHERE parcel_id IS NOT NULL
