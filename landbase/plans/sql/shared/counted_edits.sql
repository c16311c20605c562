-- Each edit once, if it has a key and its kind is a known one.
SELECT DISTINCT ON (edit_id) *, trim(itemid, {{ white_space }}) AS parcel_id
FROM registry_edits
WHERE edit_kind IN ('upsert', 'delete') AND itemid IS NOT NULL
