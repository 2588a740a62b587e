-- The monthly revenue table over the files of every layout.
SELECT * EXCLUDE (scope) FROM revenue_by_scope WHERE scope = 'history'
