-- Each parcel's utilised agricultural area.
SELECT * EXCLUDE (lon, lat) REPLACE (area_ha::DOUBLE AS area_ha, uaa_ha::DOUBLE AS uaa_ha)
FROM {{ registry_land }}
