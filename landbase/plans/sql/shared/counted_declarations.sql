-- Each keeper's last declaration per year and species.
SELECT
    decnif_num AS holding_id,
    ref_year,
    if(isfinite(livestock_units) AND livestock_units > 0, livestock_units, 0) AS units
FROM herd_declarations
WHERE decnif_num IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY decnif_num, ref_year, species ORDER BY declared_at DESC, declaration_id DESC
)
