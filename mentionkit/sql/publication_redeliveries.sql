-- Publication ids delivered in several batch files with several distinct titles, with their versions.
WITH versions AS (
    SELECT DISTINCT TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS INTEGER) AS id, src_file, title
    FROM pubmed_raw
    WHERE regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
      AND TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL
)
SELECT id, count(DISTINCT src_file) AS files, count(DISTINCT title) AS titles,
       list(struct_pack(src_file := src_file, title := title) ORDER BY src_file, title NULLS FIRST) AS versions
FROM versions
GROUP BY id
HAVING count(DISTINCT src_file) >= 2 AND count(DISTINCT title) >= 2
