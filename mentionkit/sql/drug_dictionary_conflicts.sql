-- Codes with several names, and normalised names under several codes.
SELECT 'code' AS kind, atccode AS value, list_sort(list(DISTINCT drug) FILTER (WHERE drug IS NOT NULL)) AS members
FROM drug_terms
GROUP BY atccode
HAVING count(DISTINCT drug) >= 2
UNION ALL
SELECT 'name', upper(regexp_replace(drug, '^\s+|\s+$', '', 'g')), list_sort(list(DISTINCT atccode))
FROM drug_terms
WHERE drug IS NOT NULL
GROUP BY 2
HAVING count(DISTINCT atccode) >= 2
