-- How many of each file's readable features name each required field.
SELECT
    file_name,
    layer,
    field_name,
    count(feature) AS n_features,
    count(*) FILTER (json_exists(feature, '$.properties.' || field_name)) AS n_present,
    n_present = 0 AS is_missing,
    min(n_present) OVER (PARTITION BY file_name, layer) > 0 AS file_accepted
FROM {{ delivered_features }}
JOIN {{ delivered_fields }} USING (layer)
GROUP BY file_name, layer, field_name
