-- Each delivered line's status. Loaded lines keep their properties and their shape.
WITH features AS (SELECT * FROM {{ delivered_features }}),
given AS (
    SELECT line_id, kind, feature -> ('$.properties.' || field_name) AS value
    FROM features
    JOIN {{ delivered_fields }} USING (layer)
),
mistyped AS (
    SELECT DISTINCT line_id, true AS is_mistyped
    FROM given
    WHERE CASE replace(json_type(value), 'UBIGINT', 'BIGINT')
        WHEN 'VARCHAR' THEN kind != 'text'
        WHEN 'DOUBLE' THEN kind != 'number'
        WHEN 'BIGINT' THEN kind = 'integer' AND TRY_CAST(value AS BIGINT) IS NULL
        ELSE json_type(value) != 'NULL'
    END
),
shaped AS (
    SELECT
        *,
        feature ->> if(layer = 'parcels', '$.properties.itemId', '$.properties.itemId_txt') AS key,
        layer = 'parcels' AND json_type(feature, '$.geometry') != 'NULL' AS has_geometry,
        CASE feature ->> '$.geometry.type'
            WHEN 'Polygon' THEN '[' || (feature -> '$.geometry.coordinates') || ']'
            WHEN 'MultiPolygon' THEN (feature -> '$.geometry.coordinates')::VARCHAR
        END AS coordinates,
        CASE
            WHEN regexp_full_match(coordinates, '[][0-9eE.,+-]*')
            THEN TRY_CAST(coordinates AS DOUBLE[][][][])
        END AS polygons,
        NOT contains(polygons::VARCHAR, 'NULL')
            AND len([v FOR v IN flatten(flatten(polygons)) IF len(v) < 2]) = 0 AS is_nested
    FROM features
)
SELECT
    line_id,
    file_name,
    layer,
    epsg,
    CASE
        WHEN layer NOT IN ('parcels', 'subparcels') THEN 'unknown_layer'
        WHEN feature IS NULL THEN 'malformed'
        WHEN is_mistyped THEN 'bad_value'
        WHEN has_geometry AND is_nested IS NOT true THEN 'bad_geometry'
        WHEN key IS NULL THEN 'no_key'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN feature -> '$.properties' END AS properties,
    CASE WHEN status = 'ok' THEN coalesce(polygons, []) END AS geom
FROM shaped
LEFT JOIN mistyped USING (line_id)
