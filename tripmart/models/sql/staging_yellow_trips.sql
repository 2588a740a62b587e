-- One row per yellow vendor and pickup time.
SELECT * EXCLUDE (service_type) FROM staged_trips WHERE service_type = 'Yellow'
