-- The staged trips of both services.
SELECT * EXCLUDE (scope) FROM staged_by_scope WHERE scope = 'regular'
