-- Dense daily counts of publications and trials, 2019-2020.
WITH p AS (
    SELECT *, regexp_replace(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS d FROM pubmed_raw
),
t AS (
    SELECT *, regexp_replace(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS d FROM trial_raw
),
docs AS (
    SELECT row_number() OVER () AS line_id, 'pubmed' AS source,
           CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS INTEGER) END AS pubmed_id,
           CAST(NULL AS VARCHAR) AS trial_id, title, journal, src_file,
           CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(try_strptime(d, '%d/%m/%Y')) >= 1
                    THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE)
                WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(d, '%Y-%m-%d')) >= 1
                    THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS date
    FROM p
    UNION ALL
    SELECT 1000000000 + row_number() OVER (), 'clinical_trial', CAST(NULL AS INTEGER), id, scientific_title, journal, src_file,
           CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(try_strptime(d, '%d/%m/%Y')) >= 1
                    THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE)
                WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(d, '%Y-%m-%d')) >= 1
                    THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(d, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') AND year(try_strptime(d, '%d %B %Y')) >= 1
                    THEN CAST(try_strptime(d, '%d %B %Y') AS DATE) END
    FROM t
),
m AS (
    -- Full Unicode upper case: DuckDB keeps 'ß' and 'ﬁ' as one letter, so they are expanded here.
    SELECT docs.*, dt.atccode AS drug_atccode, dt.drug AS drug_name
    FROM docs JOIN drug_terms dt
      ON contains(replace(replace(upper(docs.title), 'ẞ', 'SS'), 'ﬁ', 'FI'),
                  replace(replace(upper(dt.drug), 'ẞ', 'SS'), 'ﬁ', 'FI'))
)
, days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 DAY))
SELECT day AS date,
       count(docs.line_id) FILTER (WHERE docs.source = 'pubmed') AS publications,
       count(docs.line_id) FILTER (WHERE docs.source = 'clinical_trial') AS trials
FROM days LEFT JOIN docs ON docs.date = days.day GROUP BY day
