-- Trials re-registered as a copy whose id is the original id followed by 'x'.
WITH t AS (
    SELECT *, regexp_replace(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS d
    FROM trial_raw WHERE id IS NOT NULL
),
lines AS (
    SELECT id, scientific_title, journal,
           CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(try_strptime(d, '%d/%m/%Y')) >= 1
                    THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE)
                WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(d, '%Y-%m-%d')) >= 1
                    THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(d, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') AND year(try_strptime(d, '%d %B %Y')) >= 1
                    THEN CAST(try_strptime(d, '%d %B %Y') AS DATE) END AS date
    FROM t
),
per_id AS (SELECT id, count(*) AS lines, min(date) AS first_date FROM lines GROUP BY id)
SELECT o.id AS original_id, c.id AS copy_id, o.lines AS original_lines, c.lines AS copy_lines,
       o.first_date AS original_first_date, c.first_date AS copy_first_date,
       EXISTS (SELECT 1 FROM lines a JOIN lines b ON a.scientific_title = b.scientific_title
               WHERE a.id = o.id AND b.id = c.id) AS same_title,
       EXISTS (SELECT 1 FROM lines a JOIN lines b ON a.journal = b.journal
               WHERE a.id = o.id AND b.id = c.id) AS same_journal
FROM per_id o JOIN per_id c ON c.id = o.id || 'x'
