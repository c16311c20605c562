-- One WGS84 point per parcel record.
WITH shapes AS (SELECT objectid AS feature_id, geom FROM parcels)
SELECT objectid, lon, lat
FROM parcels
LEFT JOIN {{ shape_centroids }} ON feature_id = objectid
