-- Every edited key as its last edit leaves it.
SELECT
    parcel_id,
    n_edits,
    edit_id AS last_edit_id,
    edited_at AS last_edited_at,
    edit_kind = 'delete' AS is_deleted,
    holding_id,
    parish,
    land.area_ha::DOUBLE AS area_ha,
    uaa_ha::DOUBLE AS uaa_ha,
    lon,
    lat
FROM {{ winning_edits }}
LEFT JOIN {{ updated_land }} AS land USING (parcel_id)
