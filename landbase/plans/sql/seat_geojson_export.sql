-- The seats as they read back from GeoJSON, which alters nothing.
SELECT * FROM {{ located_holdings }}
