-- Revenue per pickup zone name, month and service.
SELECT * EXCLUDE (scope) FROM revenue_by_scope WHERE scope = 'regular'
