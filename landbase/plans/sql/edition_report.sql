-- The report's fourteen indicators.
WITH shares AS (SELECT * FROM {{ source_contribution }})
SELECT
    unnest(['holdings', 'uaa_ha', 'parcels', 'subparcels', 'municipalities']) AS indicator,
    unnest([
        count(DISTINCT holding_id),
        coalesce(sum(uaa_ha), 0)::DOUBLE,
        count(*),
        coalesce(sum(n_subparcels), 0),
        count(DISTINCT municipality)
    ]) AS value
FROM {{ integrated_land }}
UNION ALL SELECT source || '_holdings_pct', holdings_pct FROM shares
UNION ALL SELECT source || '_uaa_pct', uaa_pct FROM shares
UNION ALL SELECT 'platform_holdings', n_holdings FROM shares WHERE source = 'platform'
UNION ALL SELECT 'platform_uaa_ha', uaa_ha FROM shares WHERE source = 'platform'
UNION ALL
SELECT
    unnest(['mean_parishes', 'max_parishes', 'single_parish_pct']),
    unnest([mean_parishes, max_parishes, single_parish_pct])
FROM {{ fragmentation_summary }}
