-- The holdings of either source that have a point on the map.
SELECT * FROM {{ integrated_baseline }} WHERE lon IS NOT NULL AND lat IS NOT NULL
