-- Trial lines with the date parsed (day first, ISO, or day and English month name).
WITH t AS (
    SELECT *, regexp_replace(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS d FROM trial_raw
)
SELECT id, scientific_title,
       CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(try_strptime(d, '%d/%m/%Y')) >= 1
                THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(d, '%Y-%m-%d')) >= 1
                THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(d, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') AND year(try_strptime(d, '%d %B %Y')) >= 1
                THEN CAST(try_strptime(d, '%d %B %Y') AS DATE)
       END AS date,
       journal
FROM t
