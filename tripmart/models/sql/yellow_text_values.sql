-- The yellow text months with each readable number and time parsed, and everything else null.
WITH trimmed AS (
    SELECT file_date, store_and_fwd_flag, trim(COLUMNS(* EXCLUDE (file_date, store_and_fwd_flag)), ' ')
    FROM yellow_trips_text
)
SELECT
    file_date,
    store_and_fwd_flag,
    try_cast(regexp_extract(
        COLUMNS('_datetime$'), '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
    ).regexp_replace('^0000.*', '') AS TIMESTAMP),
    try_cast(regexp_extract(
        COLUMNS(* EXCLUDE (file_date, store_and_fwd_flag, tpep_pickup_datetime, tpep_dropoff_datetime)),
        '^[+-]?\d+(\.\d+)?$'
    ) AS DOUBLE)
FROM trimmed
