WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') AS lines,
           [('0x' || substr(sha256('7:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS draws
    FROM documents
), cut AS (
    SELECT *,
           least(draws[1] % (len(lines) + 1), draws[2] % (len(lines) + 1)) AS first_cut,
           greatest(draws[1] % (len(lines) + 1), draws[2] % (len(lines) + 1)) AS second_cut,
           CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *,
           coalesce(array_to_string(lines[:first_cut], ''), '') AS prefix,
           coalesce(array_to_string(lines[first_cut + 1:second_cut], ''), '') AS middle,
           coalesce(array_to_string(lines[second_cut + 1:], ''), '') AS suffix
    FROM cut
)
SELECT doc_id, len(lines) AS n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
