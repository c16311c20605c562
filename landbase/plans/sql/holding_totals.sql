-- The baseline without the seats.
SELECT
    holding_id, holding_name, uaa_ha, area_ha, non_uaa_ha, uaa_pct,
    n_parcels, n_uaa_parcels, n_subparcels, n_uaa_subparcels
FROM {{ holding_baseline }}
