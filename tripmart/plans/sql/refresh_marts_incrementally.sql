-- The monthly table built afresh after the later delivery has replaced its months.
SELECT * EXCLUDE (scope) FROM revenue_by_scope WHERE scope = 'refreshed'
