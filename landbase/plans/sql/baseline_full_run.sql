-- The rows at each stage, from the layers to the published files.
SELECT
    (SELECT count(*) FROM parcels) AS n_parcel_rows,
    (SELECT count(*) FROM subparcels) AS n_subparcel_rows,
    (SELECT count(DISTINCT parcel_id) FROM {{ clean_records }}) AS n_parcels,
    * EXCLUDE (n_located),
    n_holdings AS n_csv_records,
    n_located AS n_points
FROM {{ stage_counts }}
