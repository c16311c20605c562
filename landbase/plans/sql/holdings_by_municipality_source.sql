-- Holdings by the municipality of their seat and by source.
SELECT
    seat_municipality AS municipality,
    count(*) FILTER (source = 'registry') AS registry_holdings,
    count(*) FILTER (source = 'platform') AS platform_holdings,
    count(*) AS total_holdings
FROM {{ integrated_baseline }}
GROUP BY seat_municipality
