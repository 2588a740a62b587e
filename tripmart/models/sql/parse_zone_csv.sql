-- The data lines of the lookup's editions, split at the commas outside quotes.
WITH split AS (
    SELECT
        edition_date,
        line_no,
        [nullif(trim(part, '"'), '') FOR part IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM zone_csv_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT
    edition_date,
    line_no,
    try_cast(regexp_extract(fields[1], '^[+-]?\d+$') AS INTEGER) AS id,
    fields[2] AS borough,
    fields[3] AS zone,
    fields[4] AS service_zone
FROM split
