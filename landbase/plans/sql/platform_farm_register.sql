-- Totals and seat of each platform farm under its own code.
WITH plots AS (SELECT * FROM {{ platform_harmonised }} WHERE farm_code IS NOT NULL),
land AS (
    SELECT
        * REPLACE (farm_code AS holding_id, area_ha::DECIMAL(38, 8) AS area_ha, uaa_ha::DECIMAL(38, 8) AS uaa_ha),
        0 AS variant,
        NULL::VARCHAR AS parcel_label,
        NULL::BIGINT AS n_subparcels,
        NULL::BIGINT AS n_uaa_subparcels
    FROM plots
),
unlinked AS (
    SELECT
        farm_code,
        count(*) FILTER (holding_id IS NULL) AS n_unlinked_plots,
        coalesce(sum(uaa_ha::DECIMAL(38, 8)) FILTER (holding_id IS NULL), 0)::DOUBLE AS unlinked_uaa_ha
    FROM plots
    GROUP BY farm_code
)
SELECT
    farm_code, holding_name, uaa_ha, area_ha, non_uaa_ha, uaa_pct, n_parcels,
    seat_parish, seat_parcel_id, lat, lon, n_unlinked_plots, unlinked_uaa_ha
FROM {{ holdings_of_land }}
JOIN unlinked ON farm_code = holding_id
