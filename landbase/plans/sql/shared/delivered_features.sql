-- The delivered lines with their parsed feature, which is null if the line is unreadable.
WITH parsed AS (SELECT *, TRY_CAST(line_text AS JSON) AS document FROM export_lines)
SELECT
    line_id,
    file_name,
    layer,
    epsg,
    CASE
        WHEN (document ->> '$.type') = 'Feature' AND json_type(document, '$.properties') = 'OBJECT'
        THEN document
    END AS feature
FROM parsed
