-- Each key's last counted edit.
SELECT *, count(*) OVER (PARTITION BY parcel_id) AS n_edits
FROM {{ counted_edits }}
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY edited_at DESC, edit_id DESC) = 1
