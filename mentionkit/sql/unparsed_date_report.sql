-- Raw date values that do not parse under their feed's rule.
WITH p AS (
    SELECT date AS raw_date, regexp_replace(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS d
    FROM pubmed_raw
),
t AS (
    SELECT date AS raw_date, regexp_replace(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS d
    FROM trial_raw
),
parsed AS (
    SELECT 'pubmed' AS source, raw_date,
           CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(try_strptime(d, '%d/%m/%Y')) >= 1 THEN 1
                WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(d, '%Y-%m-%d')) >= 1 THEN 1
           END AS ok
    FROM p
    UNION ALL
    SELECT 'clinical_trial', raw_date,
           CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(try_strptime(d, '%d/%m/%Y')) >= 1 THEN 1
                WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(d, '%Y-%m-%d')) >= 1 THEN 1
                WHEN regexp_full_match(d, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') AND year(try_strptime(d, '%d %B %Y')) >= 1 THEN 1
           END
    FROM t
)
SELECT source, raw_date, count(*) AS lines FROM parsed WHERE ok IS NULL GROUP BY 1, 2
