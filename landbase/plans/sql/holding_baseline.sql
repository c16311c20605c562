-- One row per registry holding, with its farmed area, counts and seat.
WITH land AS (SELECT *, 'registry' AS variant FROM {{ registry_land }})
SELECT * EXCLUDE (seat_municipality, variant) FROM {{ holdings_of_land }}
