-- The registry's parcels after all edits, with exact areas and positions.
WITH winners AS (SELECT * FROM {{ winning_edits }}),
shapes AS (SELECT edit_id AS feature_id, geom FROM winners),
cover AS (
    SELECT
        edit_id,
        sum(if(eligible AND isfinite(piece.areaha), piece.areaha, 0)::DECIMAL(24, 8)) AS farmed_ha,
        count(piece.subparcela) AS n_numbered,
        count(*) FILTER (eligible) AS n_eligible
    FROM (SELECT edit_id, unnest(pieces) AS piece FROM winners)
    LEFT JOIN cover_classes ON cover_label = piece.ocsolo
    GROUP BY edit_id
)
SELECT *, NULL AS last_edit_id FROM {{ registry_land }} ANTI JOIN winners USING (parcel_id)
UNION ALL
SELECT
    parcel_id, decnif_num, decnome, numero_txt, freguesia_1, concelho_1,
    CASE WHEN isfinite(area_ha) THEN area_ha::DECIMAL(38, 8) END,
    coalesce(farmed_ha, 0), coalesce(n_numbered, 0), coalesce(n_eligible, 0),
    lon, lat, edit_id
FROM winners
LEFT JOIN cover USING (edit_id)
LEFT JOIN {{ shape_centroids }} ON feature_id = edit_id
WHERE edit_kind = 'upsert'
