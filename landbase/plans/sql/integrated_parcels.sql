-- Each holding's parcels from the best source that has it.
SELECT * REPLACE (area_ha::DOUBLE AS area_ha, uaa_ha::DOUBLE AS uaa_ha) FROM {{ integrated_land }}
