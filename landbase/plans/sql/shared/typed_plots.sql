-- Each plot once, with the number that the digits of its typed tax reference spell.
WITH plots AS (SELECT DISTINCT *, regexp_replace(tax_ref, '[^0-9]', '', 'g') AS digits FROM platform_plots)
SELECT *, CASE WHEN length(digits) BETWEEN 1 AND 18 THEN digits::BIGINT END AS typed_id FROM plots
