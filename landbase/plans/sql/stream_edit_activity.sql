-- Edits per UTC day and municipality. Those that took over a week to arrive only count as late.
WITH sorted AS (
    SELECT
        timezone('UTC', edited_at)::DATE AS edit_day,
        concelho_1 AS municipality,
        if(epoch_us(received_at) - epoch_us(edited_at) > 168 * 3600e6, 'late', edit_kind) AS kind,
        if(isfinite(area_ha), area_ha, 0)::DECIMAL(24, 8) AS ha
    FROM {{ counted_edits }}
)
SELECT
    edit_day,
    municipality,
    count(*) FILTER (kind = 'upsert') AS n_upserts,
    count(*) FILTER (kind = 'delete') AS n_deletes,
    count(*) FILTER (kind = 'late') AS n_late,
    sum(if(kind = 'upsert', ha, 0))::DOUBLE AS upserted_area_ha
FROM sorted
GROUP BY edit_day, municipality
