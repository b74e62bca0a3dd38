WITH typed AS (
  SELECT CAST(trim(id) AS INTEGER) AS id, title, journal, date AS date_text, src_file,
         regexp_replace(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS d
  FROM pubmed_raw
), states AS (
  SELECT id, title, journal, src_file,
         CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(try_strptime(d, '%d/%m/%Y')) >= 1
                THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE)
              WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(d, '%Y-%m-%d')) >= 1
                THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS date
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY id, src_file
    ORDER BY title DESC NULLS LAST, journal DESC NULLS LAST, date_text DESC NULLS LAST) = 1
), compared AS (
  SELECT *, lag((title, date, journal)) OVER (PARTITION BY id ORDER BY src_file) AS before FROM states
), versions AS (
  SELECT * FROM compared WHERE before IS NULL OR before IS DISTINCT FROM (title, date, journal)
)
SELECT id, title, date, journal, src_file, lead(src_file) OVER (PARTITION BY id ORDER BY src_file) FROM versions
