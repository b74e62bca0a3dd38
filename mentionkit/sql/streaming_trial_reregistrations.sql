WITH lines AS (
  SELECT DISTINCT id, src_file, datediff('month', DATE '2000-01-01', strptime(regexp_extract(src_file, '_(\d{4}_\d{2})', 1), '%Y_%m')) AS month
  FROM trial_raw WHERE id IS NOT NULL
)
SELECT o.id, o.src_file, c.src_file FROM lines o JOIN lines c ON c.id = o.id || 'x' AND abs(c.month - o.month) <= 3
