-- The last line that each edition has for each id.
SELECT * EXCLUDE (line_no)
FROM parse_zone_csv
WHERE id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY edition_date, id)
