-- How far each holding's parcels lie from its seat.
WITH journeys AS (
    SELECT holding_id, seat.lon, seat.lat, parcel.lon AS far_lon, parcel.lat AS far_lat, parcel.uaa_ha
    FROM {{ located_seats }} AS seat
    JOIN {{ integrated_land }} AS parcel USING (holding_id)
    WHERE parcel.lon IS NOT NULL
)
SELECT
    holding_id,
    count(*) AS n_located,
    avg(metres) AS mean_distance_m,
    max(metres) AS max_distance_m,
    sum(metres * uaa_ha) FILTER (uaa_ha > 0) / sum(uaa_ha) FILTER (uaa_ha > 0) AS weighted_distance_m,
    sum(if(metres > 1000, uaa_ha, 0))::DOUBLE AS remote_uaa_ha
FROM {{ distances }}
GROUP BY holding_id
