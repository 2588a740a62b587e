-- The conformed records of both services' regular months.
SELECT * FROM conformed_records WHERE source_table IN ('yellow_trips', 'green_trips')
