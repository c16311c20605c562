-- The periods in which each parcel had one holder.
WITH steps AS (
    SELECT parcel_id, edited_at, edit_id, edit_kind = 'upsert' AS is_held, decnif_num AS holding_id
    FROM {{ counted_edits }}
    UNION ALL
    SELECT parcel_id, NULL, NULL, true, holding_id FROM {{ registry_land }}
),
changes AS (
    SELECT *
    FROM steps
    WINDOW replay AS (PARTITION BY parcel_id ORDER BY edited_at NULLS FIRST, edit_id)
    QUALIFY NOT is_held
        OR NOT lag(is_held, 1, false) OVER replay
        OR holding_id IS DISTINCT FROM lag(holding_id) OVER replay
)
SELECT
    parcel_id,
    (count(*) FILTER (is_held) OVER replay)::INTEGER AS period_no,
    holding_id,
    edited_at AS valid_from,
    lead(edited_at) OVER replay AS valid_to
FROM changes
WINDOW replay AS (PARTITION BY parcel_id ORDER BY edited_at NULLS FIRST, edit_id)
QUALIFY is_held
