-- The unreviewed labels in the change feed, with their first use and their spread.
WITH used AS (
    SELECT edit_id, received_at, unnest(pieces) AS piece
    FROM {{ counted_edits }}
    WHERE edit_kind = 'upsert'
)
SELECT
    piece.ocsolo AS land_cover,
    first(edit_id ORDER BY received_at, edit_id) AS first_edit_id,
    min(received_at) AS first_received_at,
    count(DISTINCT edit_id) AS n_edits,
    count(*) AS n_pieces,
    sum(if(isfinite(piece.areaha), piece.areaha, 0)::DECIMAL(24, 8))::DOUBLE AS area_ha
FROM used
ANTI JOIN cover_classes ON cover_label = piece.ocsolo
WHERE piece.ocsolo IS NOT NULL
GROUP BY land_cover
