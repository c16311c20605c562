-- One row per holding of either source.
WITH land AS (SELECT *, source AS variant FROM {{ integrated_land }})
SELECT * EXCLUDE (variant), variant AS source FROM {{ holdings_of_land }}
