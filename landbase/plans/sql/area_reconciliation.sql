-- Each record's declared area beside the sum of its sub-parcels and its drawn shape.
WITH shapes AS (SELECT objectid AS feature_id, geom FROM parcels),
rings AS (
    SELECT feature_id AS objectid, abs(sum(shoelace)) * if(ring_no = 0, 1, -1) AS m2
    FROM {{ edges_in_metres }}
    GROUP BY feature_id, polygon_no, ring_no
),
drawn AS (SELECT objectid, sum(m2) / 10000 AS drawn_ha FROM rings GROUP BY objectid),
pieces AS (
    SELECT parcel_id, sum(sub_area_ha::DECIMAL(24, 8)) AS exact_pieces
    FROM {{ subparcel_records }}
    GROUP BY parcel_id
),
declared AS (SELECT *, area_ha::DECIMAL(28, 12) AS exact_area FROM {{ clean_records }})
SELECT
    objectid,
    parcel_id,
    area_ha AS declared_ha,
    exact_pieces::DOUBLE AS pieces_ha,
    drawn_ha,
    abs(exact_pieces - exact_area) * 20 > abs(exact_area) AS pieces_differ,
    abs(drawn_ha::DECIMAL(28, 12) - exact_area) * 20 > abs(exact_area) AS drawn_differ
FROM declared
LEFT JOIN pieces USING (parcel_id)
LEFT JOIN drawn USING (objectid)
