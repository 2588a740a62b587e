-- The non-null source values that become null or lose a fraction.
WITH delivered AS (
    SELECT 'yellow_trips' AS source_table, file_date, COLUMNS(* EXCLUDE (file_date))::VARCHAR FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green_trips' AS source_table, file_date, COLUMNS(* EXCLUDE (file_date))::VARCHAR FROM green_trips
    UNION ALL BY NAME
    SELECT 'yellow_trips_text' AS source_table, * FROM yellow_trips_text
    UNION ALL BY NAME
    SELECT 'green_trips_retyped' AS source_table, file_date, COLUMNS(* EXCLUDE (file_date, meter_note))::VARCHAR
    FROM green_trips_retyped
),
cells AS (
    UNPIVOT delivered
    ON COLUMNS(* EXCLUDE (source_table, file_date, store_and_fwd_flag)) INTO NAME column_name VALUE cell
),
judged AS (
    SELECT
        *,
        trim(cell, ' ') AS spelled,
        regexp_matches(column_name, '(id|_type|_count)$') AS is_int,
        CASE
            WHEN source_table <> 'yellow_trips_text' THEN true
            WHEN column_name LIKE '%datetime' THEN
                regexp_full_match(spelled, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                AND spelled NOT LIKE '0000%' AND try_cast(spelled AS TIMESTAMP) IS NOT NULL
            ELSE regexp_full_match(spelled, '[+-]?\d+(\.\d+)?')
        END AND (NOT is_int OR try_cast(trunc(try_cast(spelled AS DOUBLE)) AS INTEGER) IS NOT NULL) AS survives
    FROM cells
)
SELECT
    source_table, year(file_date)::INTEGER AS year, month(file_date)::INTEGER AS month, column_name,
    count(*) FILTER (NOT survives) AS lost_values,
    count(*) FILTER (survives AND is_int AND try_cast(spelled AS DOUBLE) % 1 <> 0) AS cut_values
FROM judged
GROUP BY ALL
HAVING lost_values + cut_values > 0
