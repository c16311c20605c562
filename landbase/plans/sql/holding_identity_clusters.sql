-- Farm codes grouped by any chain of shared tax numbers or confirmed links.
WITH ties AS (
    SELECT farm_code, typed_id AS number FROM {{ typed_plots }} WHERE farm_code IS NOT NULL
    UNION
    SELECT farm_code, CASE WHEN same_farm THEN decnif_num END FROM farm_links
),
links AS (
    SELECT one.farm_code AS a, other.farm_code AS b FROM ties AS one JOIN ties AS other USING (number)
),
members AS (
    SELECT farm_code, number, coalesce(smallest, farm_code) AS cluster_code
    FROM ties
    LEFT JOIN {{ linked_groups }} ON node = farm_code
)
SELECT DISTINCT
    farm_code,
    cluster_code,
    count(DISTINCT farm_code) OVER cluster AS n_codes,
    count(DISTINCT number) OVER cluster AS n_tax_numbers,
    min(number) OVER cluster AS min_tax_number
FROM members
WINDOW cluster AS (PARTITION BY cluster_code)
