-- The status and typed values of every delivered parcel line.
SELECT
    line_id,
    status,
    trim(properties ->> 'itemId', {{ white_space }}) AS parcel_id,
    (properties ->> 'DecNIF_num')::BIGINT AS holding_id,
    properties ->> 'DecNome' AS holding_name,
    properties ->> 'Numero_txt' AS parcel_label,
    (properties ->> 'Area_ha')::DOUBLE AS area_ha,
    properties ->> 'Freguesia_1' AS parish,
    properties ->> 'Concelho_1' AS municipality,
    len(geom)::INTEGER AS n_polygons,
    len(flatten(flatten(geom)))::INTEGER AS n_vertices
FROM {{ checked_lines }}
WHERE layer = 'parcels'
