WITH items AS (
    SELECT production_id, production_employee_id AS employee, valid_from, valid_to
    FROM (FROM production_line UNION ALL FROM production_history)
    WHERE valid_from < valid_to AND production_employee_id IS NOT NULL
), lives AS (
    SELECT c_custkey AS employee, c_valid_from, c_valid_to
    FROM (FROM customer_current UNION ALL FROM customer_history) WHERE c_valid_from < c_valid_to
), bounds (production_id, employee, instant, referring, existing) AS (
    SELECT production_id, employee, unnest([valid_from, valid_to]), unnest([1, -1]), 0 FROM items
    UNION ALL
    SELECT production_id, employee, unnest([c_valid_from, c_valid_to]), 0, unnest([1, -1])
    FROM (SELECT DISTINCT production_id, employee FROM items) JOIN lives USING (employee)
), states AS (
    SELECT production_id, employee, instant,
        sum(sum(referring)) OVER so_far > 0 AND sum(sum(existing)) OVER so_far = 0 AS orphaned
    FROM bounds GROUP BY 1, 2, 3
    WINDOW so_far AS (PARTITION BY production_id, employee ORDER BY instant)
), turns AS (
    FROM states QUALIFY orphaned <> lag(orphaned, 1, false) OVER (PARTITION BY production_id, employee ORDER BY instant)
), result AS (
    SELECT production_id, employee AS production_employee_id, instant AS orphan_from,
        lead(instant) OVER (PARTITION BY production_id, employee ORDER BY instant) AS orphan_to,
        CASE WHEN born IS NULL THEN 'unknown' WHEN instant < born THEN 'not_yet_inserted' ELSE 'deleted' END AS reason
    FROM turns LEFT JOIN (SELECT employee, min(c_valid_from) AS born FROM lives GROUP BY 1) USING (employee)
    QUALIFY orphaned
)
SELECT * REPLACE (
    strftime(orphan_from, '%Y-%m-%d %H:%M:%S') AS orphan_from,
    strftime(orphan_to, '%Y-%m-%d %H:%M:%S') AS orphan_to
)
FROM result
