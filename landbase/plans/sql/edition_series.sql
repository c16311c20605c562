-- Holdings and farmed area per edition and municipality, with the change on the year before.
WITH yearly AS (
    SELECT
        edition,
        municipality,
        count(DISTINCT holding_id) AS n_holdings,
        count(*) AS n_parcels,
        sum(uaa_ha) AS ha
    FROM {{ edition_land }}
    WHERE holding_id IS NOT NULL
    GROUP BY edition, municipality
)
SELECT
    later.* EXCLUDE (ha),
    later.ha::DOUBLE AS uaa_ha,
    later.n_holdings - earlier.n_holdings AS holdings_change,
    (later.ha - earlier.ha)::DOUBLE AS uaa_change_ha,
    uaa_change_ha / nullif(earlier.ha, 0)::DOUBLE * 100 AS uaa_change_pct
FROM yearly AS later
LEFT JOIN yearly AS earlier
    ON earlier.edition = later.edition - 1
    AND earlier.municipality IS NOT DISTINCT FROM later.municipality
