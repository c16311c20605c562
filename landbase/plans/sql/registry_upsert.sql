-- The stored parcel table after all edits.
SELECT * EXCLUDE (lon, lat) REPLACE (area_ha::DOUBLE AS area_ha, uaa_ha::DOUBLE AS uaa_ha)
FROM {{ updated_land }}
