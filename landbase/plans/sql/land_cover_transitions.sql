-- Parcels by their main cover in one edition and in the next.
WITH main_covers AS (
    SELECT edition, parcel_id, land_cover
    FROM {{ edition_pieces }}
    WHERE land_cover IS NOT NULL
    GROUP BY edition, parcel_id, land_cover
    QUALIFY row_number() OVER (PARTITION BY edition, parcel_id ORDER BY sum(ha) DESC, land_cover) = 1
),
covered AS (SELECT * FROM {{ edition_land }} LEFT JOIN main_covers USING (edition, parcel_id))
SELECT
    later.edition,
    earlier.land_cover AS from_cover,
    later.land_cover AS to_cover,
    count(*) AS n_parcels,
    coalesce(sum(later.area_ha), 0)::DOUBLE AS area_ha
FROM covered AS later
JOIN covered AS earlier ON earlier.parcel_id = later.parcel_id AND earlier.edition = later.edition - 1
GROUP BY ALL
