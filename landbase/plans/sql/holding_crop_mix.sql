-- Each holding's farmed area by crop group.
WITH pieces AS (
    SELECT land.holding_id, crop_group, coalesce(sub_uaa_ha, 0)::DECIMAL(24, 8) AS ha
    FROM {{ subparcel_eligibility }}
    JOIN {{ registry_land }} AS land USING (parcel_id)
    LEFT JOIN cover_classes ON cover_label = land_cover
    WHERE land.holding_id IS NOT NULL
),
mix AS (
    SELECT
        holding_id,
        sum(ha) AS uaa_ha,
        sum(if(crop_group = 'temporary', ha, 0)) AS temporary_ha,
        sum(if(crop_group = 'protected', ha, 0)) AS protected_ha,
        sum(if(crop_group = 'vineyard', ha, 0)) AS vineyard_ha,
        sum(if(crop_group = 'permanent', ha, 0)) AS permanent_ha,
        sum(if(crop_group = 'pasture', ha, 0)) AS pasture_ha,
        uaa_ha - temporary_ha - protected_ha - vineyard_ha - permanent_ha - pasture_ha AS other_ha
    FROM pieces
    GROUP BY holding_id
)
SELECT
    holding_id,
    COLUMNS('_ha$')::DOUBLE,
    CASE greatest(temporary_ha, protected_ha, vineyard_ha, permanent_ha, pasture_ha, other_ha, 0)
        WHEN 0 THEN NULL
        WHEN other_ha THEN 'other'
        WHEN pasture_ha THEN 'pasture'
        WHEN permanent_ha THEN 'permanent'
        WHEN protected_ha THEN 'protected'
        WHEN temporary_ha THEN 'temporary'
        WHEN vineyard_ha THEN 'vineyard'
    END AS main_group
FROM mix
