-- Each holding's parishes in each variant of `land`, the dominant one first.
SELECT
    variant,
    holding_id,
    parish,
    coalesce(sum(uaa_ha), 0) AS parish_uaa_ha,
    coalesce(sum(area_ha), 0) AS parish_area_ha,
    count(*) AS parish_n_parcels,
    row_number() OVER (
        PARTITION BY variant, holding_id ORDER BY parish_uaa_ha DESC, parish_area_ha DESC, parish
    ) AS parish_rank
FROM land
WHERE holding_id IS NOT NULL AND parish IS NOT NULL
GROUP BY variant, holding_id, parish
