-- All publication lines and those whose title contains 'a', and 'b'.
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE contains(title, 'a')) AS with_a,
       count(*) FILTER (WHERE contains(title, 'b')) AS with_b
FROM pubmed_raw
