-- Every Unicode white-space character, as one text.
SELECT string_agg(chr(code::INTEGER), '')
FROM range(1, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INTEGER), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]')
