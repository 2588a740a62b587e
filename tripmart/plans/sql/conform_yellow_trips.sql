-- The regular yellow months, conformed.
SELECT * EXCLUDE (source_table) FROM yellow_layout WHERE source_table = 'yellow_trips'
