-- Holdings, farmed area, livestock and nitrate per edition and municipality.
WITH herds AS (
    SELECT edition, seat_municipality AS municipality, sum(units) AS units
    FROM {{ counted_declarations }}
    JOIN {{ edition_backfill }} USING (holding_id)
    WHERE edition = ref_year
    GROUP BY ALL
),
means AS (SELECT * FROM {{ yearly_nitrate }}),
nitrate AS (
    SELECT
        later.year AS edition,
        municipality,
        count(*) AS n_sampled,
        avg(later.mean) AS mean_nitrate,
        avg(later.mean - earlier.mean) AS change
    FROM means AS later
    JOIN wells USING (well_id)
    LEFT JOIN means AS earlier ON earlier.well_id = later.well_id AND earlier.year = later.year - 1
    GROUP BY ALL
)
SELECT
    edition,
    municipality,
    n_holdings,
    uaa_ha,
    coalesce(units, 0) AS livestock_units,
    coalesce(n_sampled, 0) AS n_wells,
    mean_nitrate,
    if(abs(change) < 1e-9, 0, change) AS nitrate_change
FROM {{ edition_series }}
LEFT JOIN herds USING (edition, municipality)
LEFT JOIN nitrate USING (edition, municipality)
WHERE municipality IS NOT NULL
