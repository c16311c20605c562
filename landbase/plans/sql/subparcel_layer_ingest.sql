-- The status and typed values of every delivered land-cover line.
SELECT
    line_id,
    status,
    trim(properties ->> 'itemId_txt', {{ white_space }}) AS parcel_id,
    properties ->> 'SubParcela' AS subparcel_id,
    properties ->> 'OcSolo' AS land_cover,
    (properties ->> 'AreaHa')::DOUBLE AS sub_area_ha
FROM {{ checked_lines }}
WHERE layer = 'subparcels'
