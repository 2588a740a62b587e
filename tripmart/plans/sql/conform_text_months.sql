-- The yellow months that arrived as text, conformed.
SELECT * EXCLUDE (source_table) FROM yellow_layout WHERE source_table = 'yellow_trips_text'
