-- The land-cover layer under canonical names, with each row's eligibility and farmed area.
SELECT
    objectid,
    trim(itemid_txt, {{ white_space }}) AS parcel_id,
    subparcela AS subparcel_id,
    ocsolo AS land_cover,
    CASE WHEN isfinite(areaha) THEN areaha END AS sub_area_ha,
    cover_label IS NOT NULL AS is_uaa,
    crop_group,
    CASE WHEN is_uaa THEN sub_area_ha ELSE 0 END AS sub_uaa_ha
FROM subparcels
LEFT JOIN cover_classes ON ocsolo = cover_label AND eligible
