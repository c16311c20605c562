-- Totals and seat of each holding in each variant of `land`.
WITH totals AS (
    SELECT
        variant,
        holding_id,
        arg_min(holding_name, parcel_id) AS holding_name,
        coalesce(sum(uaa_ha), 0)::DOUBLE AS uaa_ha,
        coalesce(sum(area_ha), 0)::DOUBLE AS area_ha,
        count(*) AS n_parcels,
        count(*) FILTER (coalesce(n_uaa_subparcels > 0, uaa_ha > 0)) AS n_uaa_parcels,
        coalesce(sum(n_subparcels), 0)::BIGINT AS n_subparcels,
        coalesce(sum(n_uaa_subparcels), 0)::BIGINT AS n_uaa_subparcels
    FROM land
    WHERE holding_id IS NOT NULL
    GROUP BY variant, holding_id
),
seats AS (
    SELECT
        variant,
        holding_id,
        parish AS seat_parish,
        parish_uaa_ha::DOUBLE AS seat_parish_uaa_ha,
        parish_area_ha::DOUBLE AS seat_parish_area_ha,
        parish_n_parcels AS seat_parish_n_parcels,
        arg_min(parcel_id, seat_rank) AS seat_parcel_id,
        arg_min(parcel_label, seat_rank) AS seat_parcel_label,
        arg_min(uaa_ha::DOUBLE, seat_rank) AS seat_parcel_uaa_ha,
        arg_min(area_ha::DOUBLE, seat_rank) AS seat_parcel_area_ha,
        arg_min(lat, seat_rank) AS lat,
        arg_min(lon, seat_rank) AS lon,
        arg_min_null(municipality, seat_rank) AS seat_municipality
    FROM {{ ranked_candidates }}
    GROUP BY ALL
)
SELECT
    holding_id,
    holding_name,
    uaa_ha,
    area_ha,
    round_even((area_ha - uaa_ha) * 1e4, 0) / 1e4 + 0.0 AS non_uaa_ha,
    round_even(uaa_ha / nullif(area_ha, 0) * 100 * 100, 0) / 100 + 0.0 AS uaa_pct,
    n_parcels,
    n_uaa_parcels,
    n_subparcels,
    n_uaa_subparcels,
    seats.* EXCLUDE (variant, holding_id),
    variant
FROM totals
LEFT JOIN seats USING (variant, holding_id)
