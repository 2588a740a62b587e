-- The regular green months, conformed.
SELECT * EXCLUDE (source_table, meter_note) FROM green_layout WHERE source_table = 'green_trips'
