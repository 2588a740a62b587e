-- The sound trips of both services.
SELECT * EXCLUDE (scope) FROM facts_by_scope WHERE scope = 'regular'
