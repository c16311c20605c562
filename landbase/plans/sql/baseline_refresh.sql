-- The baseline rebuilt in full after all edits, compared with the edition's.
WITH land AS (SELECT *, 'updated' AS variant FROM {{ updated_land }}),
rebuilt AS (SELECT * EXCLUDE (seat_municipality, variant) FROM {{ holdings_of_land }})
SELECT
    rebuilt.* REPLACE (coalesce(rebuilt.holding_id, former.holding_id) AS holding_id),
    CASE
        WHEN former.holding_id IS NULL THEN 'added'
        WHEN rebuilt.holding_id IS NULL THEN 'removed'
        WHEN rebuilt IS DISTINCT FROM former THEN 'changed'
        ELSE 'same'
    END AS change_kind
FROM rebuilt
FULL JOIN {{ holding_baseline }} AS former ON former.holding_id = rebuilt.holding_id
