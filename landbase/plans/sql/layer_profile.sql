-- Rows, gaps, distinct values and longest text of every attribute in both layers.
WITH fields (layer, field_name, is_text) AS (
    VALUES
        ('parcels', 'itemid', true),
        ('parcels', 'decnif_num', false),
        ('parcels', 'decnome', true),
        ('parcels', 'numero_txt', true),
        ('parcels', 'area_ha', false),
        ('parcels', 'freguesia_1', true),
        ('parcels', 'concelho_1', true),
        ('subparcels', 'itemid_txt', true),
        ('subparcels', 'subparcela', true),
        ('subparcels', 'ocsolo', true),
        ('subparcels', 'areaha', false)
),
layers AS (
    SELECT 'parcels' AS layer, * REPLACE (if(isnan(area_ha), NULL, area_ha + 0.0) AS area_ha)
    FROM parcels
    UNION ALL BY NAME
    SELECT 'subparcels' AS layer, * REPLACE (if(isnan(areaha), NULL, areaha + 0.0) AS areaha)
    FROM subparcels
),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM layers)
    ON COLUMNS(* EXCLUDE (layer))
    INTO NAME field_name VALUE cell
),
sizes AS (SELECT layer, count(*) AS size FROM layers GROUP BY layer)
SELECT
    layer,
    field_name,
    coalesce(size, 0) AS n_rows,
    n_rows - count(cell) AS n_missing,
    count(DISTINCT cell) AS n_distinct,
    (max(length(cell)) FILTER (is_text))::INTEGER AS max_length
FROM fields
LEFT JOIN sizes USING (layer)
LEFT JOIN cells USING (layer, field_name)
GROUP BY layer, field_name, size
