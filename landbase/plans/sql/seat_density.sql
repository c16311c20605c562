-- Seats and their farmed area in cells of 0.005 degrees.
SELECT
    floor(round_even(lon * 1e6, 0) / 5000)::BIGINT AS cell_x,
    floor(round_even(lat * 1e6, 0) / 5000)::BIGINT AS cell_y,
    count(*) AS n_holdings,
    count(*) FILTER (source = 'platform') AS n_platform_holdings,
    sum(uaa_ha::DECIMAL(24, 8))::DOUBLE AS uaa_ha
FROM {{ located_seats }}
GROUP BY cell_x, cell_y
