-- The centroid in degrees of each drawn one of `shapes`: by area, else by length, else its start.
WITH weighted AS (
    SELECT
        *,
        shoelace
            * sign(sum(shoelace) OVER (PARTITION BY feature_id, polygon_no, ring_no))
            * if(ring_no = 0, 1, -1) AS area,
        sqrt((x1 - x0) ^ 2 + (y1 - y0) ^ 2) AS length,
        first(x0) OVER shape AS x,
        first(y0) OVER shape AS y
    FROM {{ edges_in_degrees }}
    WINDOW shape AS (PARTITION BY feature_id ORDER BY polygon_no, ring_no, vertex_no)
),
centres AS (
    SELECT
        feature_id,
        CASE WHEN abs(sum(area)) > 1e-14 * sum(abs(area)) THEN sum(area) END AS total_area,
        min(x) + coalesce(
            sum(area * ((ring_x - x) + (x0 - x) + (x1 - x)) / 3) / total_area,
            sum(length * ((x0 - x) + (x1 - x)) / 2) / nullif(sum(length), 0),
            0
        ) AS lon,
        min(y) + coalesce(
            sum(area * ((ring_y - y) + (y0 - y) + (y1 - y)) / 3) / total_area,
            sum(length * ((y0 - y) + (y1 - y)) / 2) / nullif(sum(length), 0),
            0
        ) AS lat
    FROM weighted
    GROUP BY feature_id
)
SELECT feature_id, round_even(lon * 1e6, 0) / 1e6 AS lon, round_even(lat * 1e6, 0) / 1e6 AS lat
FROM centres
