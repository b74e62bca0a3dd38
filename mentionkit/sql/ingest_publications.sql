-- Publication lines with integer ids and the date parsed (day first or ISO).
WITH p AS (
    SELECT *, regexp_replace(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS d FROM pubmed_raw
)
SELECT TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS INTEGER) AS id, title,
       CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(try_strptime(d, '%d/%m/%Y')) >= 1
                THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(d, '%Y-%m-%d')) >= 1
                THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
       END AS date,
       journal
FROM p
