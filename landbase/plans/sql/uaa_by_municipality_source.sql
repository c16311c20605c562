-- Farmed area by the municipality it lies in and by source.
SELECT
    municipality,
    sum(if(source = 'registry', uaa_ha, 0))::DOUBLE AS registry_uaa_ha,
    sum(if(source = 'platform', uaa_ha, 0))::DOUBLE AS platform_uaa_ha,
    sum(uaa_ha)::DOUBLE AS total_uaa_ha
FROM {{ integrated_land }}
GROUP BY municipality
