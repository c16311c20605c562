-- One row per edition and parcel key, with exact areas.
WITH archived AS (
    SELECT
        edition,
        parcel_id,
        arg_min(decnif_num, record_id) AS holding_id,
        arg_min(freguesia_1, record_id) AS parish,
        arg_min(concelho_1, record_id) AS municipality,
        (arg_min(area_ha, record_id) FILTER (isfinite(area_ha)))::DECIMAL(38, 8) AS area_ha
    FROM {{ archived_records }}
    GROUP BY edition, parcel_id
),
farmed AS (
    SELECT edition, parcel_id, sum(ha) AS ha
    FROM {{ edition_pieces }}
    JOIN cover_classes ON cover_label = land_cover AND eligible
    GROUP BY edition, parcel_id
)
SELECT archived.*, coalesce(ha, 0) AS uaa_ha FROM archived LEFT JOIN farmed USING (edition, parcel_id)
UNION ALL BY NAME
SELECT 2026 AS edition, * FROM {{ registry_land }}
