-- Exact farmed area and sub-parcel counts per parcel key.
SELECT
    parcel_id,
    sum(sub_area_ha::DECIMAL(24, 8)) FILTER (is_uaa) AS farmed_ha,
    count(subparcel_id) AS n_numbered,
    count(*) FILTER (is_uaa) AS n_eligible
FROM {{ subparcel_records }}
GROUP BY parcel_id
