-- Each yellow trip in its reissued version if it has one.
SELECT * EXCLUDE (scope, service_type)
FROM staged_by_scope
WHERE service_type = 'Yellow' AND scope IN ('regular', 'reissued')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scope = 'reissued' DESC) = 1
