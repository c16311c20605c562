-- How many holdings there are, and how many got a parish, a seat, farmed area and a point.
SELECT
    count(*) AS n_holdings,
    count(seat_parish) AS n_dominant_parishes,
    count(seat_parcel_id) AS n_seat_parcels,
    count(*) FILTER (uaa_ha > 0) AS n_with_uaa,
    count(lon + lat) AS n_located
FROM {{ holding_baseline }}
