-- The registry's held parcels and the plots of the holdings that it lacks, with exact areas.
WITH registered AS (SELECT * FROM {{ registry_land }} WHERE holding_id IS NOT NULL)
SELECT 'registry' AS source, * FROM registered
UNION ALL BY NAME
SELECT
    'platform' AS source,
    * EXCLUDE (farm_code, id_basis)
    REPLACE (area_ha::DECIMAL(38, 8) AS area_ha, uaa_ha::DECIMAL(38, 8) AS uaa_ha)
FROM {{ platform_harmonised }}
ANTI JOIN registered USING (holding_id)
WHERE holding_id IS NOT NULL
