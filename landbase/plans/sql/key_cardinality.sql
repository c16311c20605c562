-- Null, repeated and dominant keys in both layers. The rows of size 0 stand in for empty layers.
WITH groups (layer, key_name, has_key, size) AS (
    SELECT 'parcels', 'holding_id', holding_id IS NOT NULL, count(*)
    FROM {{ clean_records }} GROUP BY holding_id
    UNION ALL
    SELECT 'parcels', 'parcel_id', parcel_id IS NOT NULL, count(*)
    FROM {{ clean_records }} GROUP BY parcel_id
    UNION ALL
    SELECT 'subparcels', 'parcel_id', parcel_id IS NOT NULL, count(*)
    FROM {{ subparcel_records }} GROUP BY parcel_id
    UNION ALL
    VALUES
        ('parcels', 'holding_id', false, 0),
        ('parcels', 'parcel_id', false, 0),
        ('subparcels', 'parcel_id', false, 0)
)
SELECT
    layer,
    key_name,
    sum(size)::BIGINT AS n_rows,
    sum(if(has_key, 0, size))::BIGINT AS n_null_keys,
    count(*) FILTER (has_key) AS n_keys,
    count(*) FILTER (has_key AND size > 1) AS n_repeated_keys,
    max(if(has_key, size, 0)) AS max_rows_per_key
FROM groups
GROUP BY layer, key_name
