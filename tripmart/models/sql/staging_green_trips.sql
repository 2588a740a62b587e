-- One row per green vendor and pickup time.
SELECT * EXCLUDE (service_type) FROM staged_trips WHERE service_type = 'Green'
