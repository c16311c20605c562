-- The parcel layer under canonical names, with clean keys and finite areas.
SELECT
    objectid,
    trim(itemid, {{ white_space }}) AS parcel_id,
    decnif_num AS holding_id,
    decnome AS holding_name,
    numero_txt AS parcel_label,
    CASE WHEN isfinite(area_ha) THEN area_ha END AS area_ha,
    freguesia_1 AS parish,
    concelho_1 AS municipality
FROM parcels
