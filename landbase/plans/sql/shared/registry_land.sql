-- One row per parcel key with exact areas and a position. Repeated keys multiply their cover.
WITH keys AS (
    SELECT
        parcel_id,
        arg_min(COLUMNS(* EXCLUDE (objectid, parcel_id)), objectid),
        count(*) AS n_records
    FROM {{ parcel_records }}
    WHERE parcel_id IS NOT NULL
    GROUP BY parcel_id
)
SELECT
    parcel_id,
    holding_id,
    holding_name,
    parcel_label,
    parish,
    municipality,
    area_ha::DECIMAL(38, 8) AS area_ha,
    coalesce(farmed_ha, 0) * n_records AS uaa_ha,
    coalesce(n_numbered, 0) * n_records AS n_subparcels,
    coalesce(n_eligible, 0) * n_records AS n_uaa_subparcels,
    lon,
    lat
FROM keys
LEFT JOIN {{ cover_per_key }} USING (parcel_id)
