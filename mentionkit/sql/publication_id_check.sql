-- Publication lines whose id is not a signed 32-bit integer.
SELECT id, title, src_file
FROM pubmed_raw
WHERE id IS NULL
   OR NOT regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
   OR TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL
