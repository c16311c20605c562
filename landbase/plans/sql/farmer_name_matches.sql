-- Farms and holdings whose folded names are at most two edits apart.
WITH farms AS (
    SELECT DISTINCT
        farm_code,
        trim(regexp_replace(lower(strip_accents(farmer)), '[^a-z0-9]+', ' ', 'g')) AS name
    FROM platform_plots
    WHERE farm_code IS NOT NULL AND name != ''
),
holdings AS (
    SELECT DISTINCT
        decnif_num AS holding_id,
        trim(regexp_replace(lower(strip_accents(decnome)), '[^a-z0-9]+', ' ', 'g')) AS name
    FROM parcels
    WHERE holding_id IS NOT NULL AND name != ''
)
SELECT farm_code, holding_id, min(levenshtein(farms.name, holdings.name))::INTEGER AS edit_distance
FROM farms
JOIN holdings ON length(farms.name) BETWEEN length(holdings.name) - 2 AND length(holdings.name) + 2
WHERE levenshtein(farms.name, holdings.name) <= 2
GROUP BY farm_code, holding_id
