-- The holdings that entered, left, stayed or moved their seat from each edition to the next.
WITH later AS (
    SELECT edition, holding_id, uaa_ha::DECIMAL(24, 8) AS ha, seat_parish FROM {{ edition_backfill }}
),
earlier AS (SELECT * REPLACE (edition + 1 AS edition) FROM later)
SELECT
    edition,
    count(*) FILTER (earlier.ha IS NULL) AS n_entered,
    count(*) FILTER (later.ha IS NULL) AS n_left,
    count(later.ha - earlier.ha) AS n_stayed,
    count(*) FILTER (later.seat_parish != earlier.seat_parish) AS n_seat_moved,
    sum(if(earlier.ha IS NULL, later.ha, 0))::DOUBLE AS entered_uaa_ha,
    sum(if(later.ha IS NULL, earlier.ha, 0))::DOUBLE AS left_uaa_ha,
    coalesce(sum(later.ha - earlier.ha), 0)::DOUBLE AS stayed_change_ha
FROM later
FULL JOIN earlier USING (edition, holding_id)
GROUP BY edition
HAVING count(later.ha) > 0 AND count(earlier.ha) > 0
