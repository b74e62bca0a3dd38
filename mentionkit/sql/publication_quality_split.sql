-- Every document line with the first quarantine reason that applies, NULL when clean.
WITH p AS (
    SELECT *, regexp_replace(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS d FROM pubmed_raw
),
t AS (
    SELECT *, regexp_replace(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS d FROM trial_raw
)
SELECT 'pubmed' AS source, id, src_file,
       CASE WHEN id IS NULL OR NOT regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                 OR TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL THEN 'bad_id'
            WHEN title IS NULL OR regexp_replace(title, '^\s+|\s+$', '', 'g') = '' THEN 'blank_title'
            WHEN NOT coalesce((regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(try_strptime(d, '%d/%m/%Y')) >= 1)
                   OR (regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(d, '%Y-%m-%d')) >= 1), false)
                 OR d IS NULL THEN 'bad_date'
            WHEN journal IS NULL THEN 'no_journal'
       END AS reason
FROM p
UNION ALL
SELECT 'clinical_trial', id, src_file,
       CASE WHEN id IS NULL THEN 'bad_id'
            WHEN scientific_title IS NULL OR regexp_replace(scientific_title, '^\s+|\s+$', '', 'g') = '' THEN 'blank_title'
            WHEN NOT coalesce((regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(try_strptime(d, '%d/%m/%Y')) >= 1)
                   OR (regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(d, '%Y-%m-%d')) >= 1)
                   OR (regexp_full_match(d, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') AND year(try_strptime(d, '%d %B %Y')) >= 1), false)
                 OR d IS NULL THEN 'bad_date'
            WHEN journal IS NULL THEN 'no_journal'
       END
FROM t
