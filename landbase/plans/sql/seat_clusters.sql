-- Density-based clusters: a core seat has five seats within 150 metres.
WITH placed AS (SELECT holding_id, lon, lat FROM {{ located_seats }}),
journeys AS (
    SELECT own.*, other.holding_id AS neighbour, other.lon AS far_lon, other.lat AS far_lat
    FROM placed AS own
    JOIN placed AS other ON other.lat BETWEEN own.lat - 0.002 AND own.lat + 0.002
),
neighbours AS (SELECT holding_id, neighbour FROM {{ distances }} WHERE metres <= 150),
cores AS (SELECT holding_id FROM neighbours GROUP BY holding_id HAVING count(*) >= 5),
links AS (
    SELECT holding_id AS a, neighbour AS b
    FROM neighbours
    WHERE a IN (SELECT * FROM cores) AND b IN (SELECT * FROM cores)
)
SELECT
    holding_id,
    count(*) AS n_neighbours,
    CASE WHEN n_neighbours >= 5 THEN 'core' WHEN count(node) > 0 THEN 'border' ELSE 'noise' END
        AS seat_role,
    min(smallest) AS cluster_id
FROM neighbours
LEFT JOIN {{ linked_groups }} ON node = neighbour
GROUP BY holding_id
