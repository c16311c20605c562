-- The parishes and municipalities over which each holding's parcels spread.
SELECT
    holding_id,
    source,
    count(*) AS n_parcels,
    count(DISTINCT parish) AS n_parishes,
    count(DISTINCT municipality) AS n_municipalities
FROM {{ integrated_land }}
GROUP BY holding_id, source
