-- The holdings that can be put on a map.
SELECT * FROM {{ holding_baseline }} WHERE lat IS NOT NULL AND lon IS NOT NULL
