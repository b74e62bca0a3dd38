-- Normalised journal names written in several raw ways.
WITH j AS (
    SELECT journal FROM pubmed_raw WHERE journal IS NOT NULL
    UNION ALL
    SELECT journal FROM trial_raw WHERE journal IS NOT NULL
)
SELECT lower(regexp_replace(regexp_replace(journal, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm,
       list_sort(list(DISTINCT journal)) AS variants,
       count(*) AS lines
FROM j
GROUP BY 1
HAVING count(DISTINCT journal) >= 2
