-- Each record's stated names, against those of every record of another key that shares an edge with it.
WITH shapes AS (SELECT objectid AS feature_id, geom FROM parcels),
edges AS (SELECT * FROM {{ listed_edges }}),
neighbours AS (
    SELECT DISTINCT one.objectid, other.objectid AS voter_id FROM edges AS one JOIN edges AS other USING (edge)
),
stated AS (
    SELECT *, lower(strip_accents(trim(stated_name, {{ white_space }}))) AS folded
    FROM (
        SELECT
            objectid, parcel_id,
            unnest(['parish', 'municipality']) AS level,
            unnest([parish, municipality]) AS stated_name
        FROM {{ clean_records }}
    )
    WHERE parcel_id IS NOT NULL AND stated_name IS NOT NULL
),
votes AS (
    SELECT own.objectid, own.level, voter.stated_name AS name, voter.folded = own.folded AS is_alike, count(*) AS n
    FROM stated AS own
    JOIN neighbours USING (objectid)
    JOIN stated AS voter ON voter.objectid = voter_id AND voter.level = own.level AND voter.parcel_id != own.parcel_id
    GROUP BY ALL
)
SELECT
    objectid,
    level,
    stated_name,
    coalesce(sum(n), 0)::BIGINT AS n_voters,
    CASE
        WHEN n_voters = 0 THEN 'unchecked'
        WHEN bool_or(name = stated_name) THEN 'confirmed'
        WHEN bool_or(is_alike) THEN 'variant'
        ELSE 'conflict'
    END AS status,
    CASE status
        WHEN 'variant' THEN first(name ORDER BY n DESC, name) FILTER (is_alike)
        WHEN 'conflict' THEN first(name ORDER BY n DESC, name)
    END AS proposed_name
FROM stated
LEFT JOIN votes USING (objectid, level)
GROUP BY objectid, level, stated_name
