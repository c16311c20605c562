-- The holdings whose area or seat changes when the ruling on one doubtful label is reversed.
WITH doubtful AS (SELECT * FROM cover_classes WHERE doubtful),
gains AS (
    SELECT
        cover_label AS variant,
        parcel_id,
        sum(if(eligible, -sub_area_ha, sub_area_ha)::DECIMAL(24, 8)) AS gain_ha
    FROM {{ subparcel_eligibility }}
    JOIN doubtful ON cover_label = land_cover
    GROUP BY ALL
),
scenarios AS (
    SELECT *, unnest((SELECT list(cover_label) FROM doubtful)) AS variant FROM {{ registry_land }}
),
land AS (
    SELECT * REPLACE (uaa_ha + coalesce(gain_ha, 0) AS uaa_ha)
    FROM scenarios
    LEFT JOIN gains USING (variant, parcel_id)
)
SELECT
    variant AS cover_label,
    holding_id,
    ruled.uaa_ha,
    reversed.uaa_ha AS scenario_uaa_ha,
    ruled.seat_parish,
    reversed.seat_parish AS scenario_seat_parish,
    ruled.seat_parcel_id,
    reversed.seat_parcel_id AS scenario_seat_parcel_id
FROM {{ holding_baseline }} AS ruled
JOIN {{ holdings_of_land }} AS reversed USING (holding_id)
WHERE ruled.uaa_ha != reversed.uaa_ha OR ruled.seat_parcel_id != reversed.seat_parcel_id
