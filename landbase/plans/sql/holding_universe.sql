-- Every holding that any of four sources knows.
WITH mentions (holding_id, priority) AS (
    SELECT holding_id, 1 FROM {{ registry_land }}
    UNION SELECT holding_id, 2 FROM {{ platform_harmonised }}
    UNION SELECT decnif_num, 3 FROM herd_declarations
    UNION SELECT decnif_num, 4 FROM wells
)
SELECT
    holding_id,
    bool_or(priority = 1) AS in_registry,
    bool_or(priority = 2) AS in_platform,
    bool_or(priority = 3) AS in_livestock,
    bool_or(priority = 4) AS in_wells,
    count(*)::INTEGER AS n_sources,
    ['registry', 'platform', 'livestock', 'wells'][min(priority)] AS best_source
FROM mentions
WHERE holding_id IS NOT NULL
GROUP BY holding_id
