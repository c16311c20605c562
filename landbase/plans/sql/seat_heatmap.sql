-- The quartic kernel density of seats, with a bandwidth of 300 metres, at nodes 0.001 degrees apart.
WITH node_rows AS (
    SELECT
        lon,
        lat,
        least(ceil(5 / cos(radians(lat))), 180000)::BIGINT AS reach,
        unnest(range(-4, 5)) + round(lat * 1000)::BIGINT AS node_y
    FROM {{ located_seats }}
),
nodes AS (
    SELECT
        *,
        (unnest(range(-reach, reach)) + round(lon * 1000)::BIGINT + 540000) % 360000 - 180000 AS node_x
    FROM node_rows
    WHERE abs(node_y) < 90000
),
journeys AS (SELECT *, node_x / 1000 AS far_lon, node_y / 1000 AS far_lat FROM nodes)
SELECT
    node_x,
    node_y,
    count(*) AS n_seats,
    sum(3 / (pi() * 0.09) * (1 - (metres / 300) ^ 2) ^ 2) AS density
FROM {{ distances }}
WHERE metres < 300
GROUP BY node_x, node_y
