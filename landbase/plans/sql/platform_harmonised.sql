-- The platform's plots in the registry's schema and under its holding ids.
WITH crosswalk AS (
    SELECT farm_code, arg_max(decnif_num, link_id) AS linked_id
    FROM farm_links
    WHERE same_farm
    GROUP BY farm_code
)
SELECT
    plot_ref AS parcel_id,
    farm_code,
    coalesce(linked_id, typed_id) AS holding_id,
    CASE
        WHEN linked_id IS NOT NULL THEN 'link'
        WHEN typed_id IS NOT NULL THEN 'tax_ref'
        ELSE 'none'
    END AS id_basis,
    farmer AS holding_name,
    parish_name AS parish,
    municipality_name AS municipality,
    CASE WHEN isfinite(plot_ha) THEN plot_ha END AS area_ha,
    CASE WHEN isfinite(farmed_ha) THEN farmed_ha ELSE 0 END AS uaa_ha,
    CASE WHEN isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90 THEN lon END AS lon,
    CASE WHEN isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90 THEN lat END AS lat
FROM {{ typed_plots }}
LEFT JOIN crosswalk USING (farm_code)
