-- Active clients per first-purchase cohort and months since.
WITH activity AS (
    SELECT DISTINCT client_id,
           CAST(date_trunc('month', CAST(try_strptime(date, '%d-%m-%Y') AS DATE)) AS DATE) AS month
    FROM shop_txn
    WHERE client_id IS NOT NULL AND regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND try_strptime(date, '%d-%m-%Y') IS NOT NULL
),
cohorts AS (SELECT client_id, min(month) AS cohort FROM activity GROUP BY client_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort,
       CAST((year(a.month) - year(c.cohort)) * 12 + month(a.month) - month(c.cohort) AS INTEGER) AS months_since,
       count(*) AS active,
       any_value(s.cohort_size) AS cohort_size
FROM activity a JOIN cohorts c USING (client_id) JOIN sizes s ON s.cohort = c.cohort
GROUP BY 1, 2
