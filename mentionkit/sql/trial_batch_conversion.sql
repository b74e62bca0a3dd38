-- Every trial line, unchanged.
SELECT id, scientific_title, date, journal, src_file FROM trial_raw
