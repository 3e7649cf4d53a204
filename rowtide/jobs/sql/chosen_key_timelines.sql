WITH chosen AS (
    SELECT c_custkey FROM customer_feed ANTI JOIN role_members USING (login_name)
), versions AS (
    FROM (FROM customer_current UNION ALL FROM customer_history) SEMI JOIN chosen USING (c_custkey)
    WHERE c_valid_from < c_valid_to
), result AS (
    SELECT 'all' AS scan, * FROM versions
    UNION ALL
    SELECT 'as_of', * FROM versions WHERE c_valid_from <= '2026-01-01' AND c_valid_to > '2026-01-01'
    UNION ALL
    SELECT 'from_to', * FROM versions WHERE c_valid_from < '2026-07-01' AND c_valid_to > '2026-01-01'
    UNION ALL
    SELECT 'contained_in', * FROM versions WHERE c_valid_from >= '2026-01-01' AND c_valid_to <= '2026-07-01'
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
