-- Pairs of records with different keys that share more than a square metre.
WITH outlines AS (SELECT * FROM {{ sound_edges }} WHERE layer = 'parcels'),
pairs AS (SELECT * FROM {{ meeting_shapes }} WHERE id_a < id_b),
records AS (SELECT * FROM {{ clean_records }})
SELECT
    id_a AS objectid_a,
    id_b AS objectid_b,
    overlap_m2,
    a.holding_id = b.holding_id AS same_holding
FROM pairs
JOIN {{ shared_areas }} USING (pair)
JOIN records AS a ON a.objectid = id_a
JOIN records AS b ON b.objectid = id_b
WHERE overlap_m2 > 1 AND a.parcel_id != b.parcel_id
