-- Stripped trial titles held by two or more lines.
WITH t AS (SELECT regexp_replace(scientific_title, '^\s+|\s+$', '', 'g') AS title, id FROM trial_raw)
SELECT title, count(*) AS lines,
       coalesce(list_sort(list(DISTINCT id) FILTER (WHERE id IS NOT NULL)), []) AS ids,
       count(*) FILTER (WHERE id IS NULL) AS null_ids
FROM t
WHERE title IS NOT NULL AND title <> ''
GROUP BY title
HAVING count(*) >= 2
