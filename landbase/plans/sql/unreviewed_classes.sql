-- Labels without a ruling, each with the reviewed label that it may be a slip for.
WITH flagged AS (
    SELECT
        land_cover,
        count(*) AS n_rows,
        coalesce(sum(sub_area_ha::DECIMAL(24, 8)), 0)::DOUBLE AS area_ha,
        count(DISTINCT parcel_id) AS n_parcels
    FROM {{ subparcel_records }}
    ANTI JOIN cover_classes ON cover_label = land_cover
    WHERE land_cover IS NOT NULL
    GROUP BY land_cover
)
SELECT
    *,
    (
        SELECT min(cover_label)
        FROM cover_classes
        WHERE lower(strip_accents(trim(cover_label, {{ white_space }})))
            = lower(strip_accents(trim(land_cover, {{ white_space }})))
    ) AS lookalike
FROM flagged
