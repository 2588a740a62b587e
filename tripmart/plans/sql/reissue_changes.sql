-- The trips that differ between the two versions of the reissued months.
WITH versions AS (
    SELECT * EXCLUDE (service_type) FROM staged_by_scope WHERE scope IN ('superseded', 'reissued')
),
cells AS (
    UNPIVOT (SELECT id, replace([COLUMNS(* EXCLUDE (scope, id))]::VARCHAR, '[-0.0]', '[0.0]') FROM versions)
    ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE cell
),
differences AS (
    SELECT id, string_agg(column_name, ',' ORDER BY column_name) AS changed_columns
    FROM (SELECT id, column_name FROM cells GROUP BY ALL HAVING count(DISTINCT cell) > 1)
    GROUP BY id
)
SELECT
    id,
    CASE WHEN count(*) = 2 THEN 'updated' WHEN min(scope) = 'reissued' THEN 'inserted' ELSE 'deleted' END AS change,
    changed_columns,
    max(total_amount) FILTER (scope = 'superseded') AS old_total_amount,
    max(total_amount) FILTER (scope = 'reissued') AS new_total_amount
FROM versions LEFT JOIN differences USING (id)
GROUP BY id, changed_columns
HAVING count(*) = 1 OR changed_columns IS NOT NULL
