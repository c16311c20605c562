-- Each holding's size and seat in each edition.
WITH land AS (SELECT *, edition AS variant FROM {{ edition_land }}),
spread AS (SELECT variant, holding_id, count(DISTINCT parish) AS n_parishes FROM land GROUP BY ALL)
SELECT
    variant AS edition, holding_id, uaa_ha, area_ha, n_parcels, n_parishes,
    seat_parish, seat_municipality, seat_parcel_id
FROM {{ holdings_of_land }}
JOIN spread USING (variant, holding_id)
