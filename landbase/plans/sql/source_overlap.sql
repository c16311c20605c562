-- What each source says of the holdings that both have.
WITH registry AS (
    SELECT holding_id, count(*) AS n_parcels, sum(uaa_ha) AS ha, list(DISTINCT parish) AS parishes
    FROM {{ registry_land }}
    GROUP BY holding_id
),
platform AS (
    SELECT
        holding_id,
        count(*) AS n_plots,
        sum(uaa_ha::DECIMAL(24, 8)) AS ha,
        list(DISTINCT parish) AS parishes,
        count(DISTINCT farm_code) AS n_farm_codes
    FROM {{ platform_harmonised }}
    GROUP BY holding_id
)
SELECT
    holding_id,
    n_parcels,
    registry.ha::DOUBLE AS registry_uaa_ha,
    n_plots,
    platform.ha::DOUBLE AS platform_uaa_ha,
    (platform.ha - registry.ha)::DOUBLE AS uaa_gap_ha,
    n_farm_codes,
    list_count(list_intersect(registry.parishes, platform.parishes)) AS n_shared_parishes
FROM registry
JOIN platform USING (holding_id)
