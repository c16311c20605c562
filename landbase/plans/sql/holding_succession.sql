-- Each holding in each edition, traced forward from the row where its farm began.
WITH RECURSIVE held AS (
    SELECT edition, parcel_id, holding_id FROM {{ edition_land }} WHERE holding_id IS NOT NULL
),
sizes AS (SELECT edition, holding_id, count(*) AS n_parcels FROM held GROUP BY ALL),
heirs AS (
    SELECT now.edition, now.holding_id, past.holding_id AS predecessor_id
    FROM (FROM held JOIN sizes USING (edition, holding_id)) now
    JOIN (FROM held JOIN sizes USING (edition, holding_id)) past
      ON past.parcel_id = now.parcel_id AND past.edition = now.edition - 1
    WHERE NOT EXISTS (FROM sizes s WHERE s.edition = past.edition AND s.holding_id = now.holding_id)
      AND NOT EXISTS (FROM sizes s WHERE s.edition = now.edition AND s.holding_id = past.holding_id)
    GROUP BY ALL
    HAVING 2 * count(*) > greatest(min(now.n_parcels), min(past.n_parcels))
),
classed AS (
    SELECT
        *,
        CASE WHEN NOT EXISTS (FROM sizes s WHERE s.edition = own.edition - 1) THEN 'first'
             WHEN EXISTS (FROM sizes s WHERE s.edition = own.edition - 1 AND s.holding_id = own.holding_id)
             THEN 'stayed'
             WHEN predecessor_id IS NOT NULL THEN 'succeeded'
             ELSE 'new' END AS status
    FROM sizes own
    LEFT JOIN heirs USING (edition, holding_id)
),
origins AS (
    SELECT edition, holding_id, edition AS origin_edition, holding_id AS origin_holding_id
    FROM classed
    WHERE status IN ('first', 'new')
    UNION ALL
    SELECT later.edition, later.holding_id, origin_edition, origin_holding_id
    FROM origins
    JOIN classed later
      ON later.edition = origins.edition + 1 AND coalesce(predecessor_id, later.holding_id) = origins.holding_id
)
SELECT edition, holding_id, n_parcels, status, predecessor_id, origin_edition, origin_holding_id
FROM classed
JOIN origins USING (edition, holding_id)
