-- The green months that arrived in other types, conformed.
SELECT * EXCLUDE (source_table) FROM green_layout WHERE source_table = 'green_trips_retyped'
