-- The clean parcel records with a point in place of their shape.
SELECT * FROM {{ clean_records }} JOIN {{ parcel_centroids }} USING (objectid)
