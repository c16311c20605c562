-- Keys on several records, with the area they inflate and the claimants left without land.
WITH land AS (SELECT * FROM {{ registry_land }}),
claims AS (
    SELECT
        parcel_id,
        holding_id AS claimant,
        NOT EXISTS (SELECT * FROM land WHERE land.holding_id = records.holding_id) AS is_landless
    FROM {{ clean_records }} AS records
)
SELECT
    parcel_id,
    count(*) AS n_records,
    count(DISTINCT claimant) AS n_claimants,
    holding_id AS kept_holding_id,
    count(DISTINCT claimant) FILTER (is_landless) AS n_vanished,
    uaa_ha::DOUBLE AS uaa_ha,
    (uaa_ha * (n_records - 1))::DOUBLE / n_records AS excess_uaa_ha
FROM claims
JOIN land USING (parcel_id)
GROUP BY parcel_id, holding_id, uaa_ha
HAVING n_records > 1
