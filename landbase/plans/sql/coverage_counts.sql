-- Parcels that are wholly, partly and not at all farmed. The three tests are independent.
SELECT
    count(*) AS n_parcels,
    count(*) FILTER (n_uaa_subparcels = n_subparcels) AS n_full,
    count(*) FILTER (n_uaa_subparcels > 0 AND n_uaa_subparcels < n_subparcels) AS n_mixed,
    count(*) FILTER (n_uaa_subparcels = 0) AS n_none
FROM {{ registry_land }}
