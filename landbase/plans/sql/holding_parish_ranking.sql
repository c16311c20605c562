-- The parishes where each holding has land, the dominant one first.
WITH land AS (SELECT *, 'registry' AS variant FROM {{ registry_land }})
SELECT
    holding_id,
    parish,
    parish_uaa_ha::DOUBLE AS uaa_ha,
    parish_area_ha::DOUBLE AS area_ha,
    parish_n_parcels AS n_parcels,
    parish_rank::INTEGER AS parish_rank
FROM {{ ranked_parishes }}
