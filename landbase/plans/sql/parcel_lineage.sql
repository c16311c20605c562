-- Split and renumbered keys, found by walking down from the keys that have no parent.
WITH RECURSIVE parents AS (
    SELECT parcel_id, trim(parent_itemid, {{ white_space }}) AS parent_id
    FROM {{ counted_edits }}
    WHERE edit_kind = 'upsert' AND parent_itemid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY edited_at, edit_id) = 1
),
descendants (parcel_id, root_id, depth) AS (
    SELECT parcel_id, parent_id, 1 FROM parents WHERE parent_id NOT IN (SELECT parcel_id FROM parents)
    UNION ALL
    SELECT parents.parcel_id, root_id, depth + 1
    FROM descendants
    JOIN parents ON parent_id = descendants.parcel_id
)
SELECT
    parents.*,
    root_id,
    depth,
    roots.holding_id AS root_holding_id,
    root_id IS NULL AS in_cycle
FROM parents
LEFT JOIN descendants USING (parcel_id)
LEFT JOIN {{ registry_land }} AS roots ON roots.parcel_id = root_id
