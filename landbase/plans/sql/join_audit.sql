-- What matched between the layers, and what farmed area reaches no parcel.
WITH orphans AS (
    SELECT * FROM {{ subparcel_records }} ANTI JOIN {{ clean_records }} USING (parcel_id)
)
SELECT
    count(*) AS n_joined_rows,
    count(*) FILTER (land_cover IS NULL) AS n_null_cover,
    count(subparcela) AS n_subparcel_ids,
    count(*) FILTER (is_uaa) AS n_uaa_subparcels,
    count(DISTINCT parcel_id) FILTER (sub_objectid IS NULL) AS n_childless_parcels,
    (SELECT count(*) FROM orphans) AS n_orphans,
    (SELECT coalesce(sum(sub_uaa_ha::DECIMAL(24, 8)), 0)::DOUBLE FROM orphans) AS orphan_uaa_ha
FROM {{ subparcel_eligibility }}
LEFT JOIN subparcels ON objectid = sub_objectid
