WITH stored AS (
    SELECT 'current' AS side, * FROM customer_current
    UNION ALL
    SELECT 'history', * FROM customer_history
), result AS (
    SELECT * EXCLUDE (c_email) FROM stored
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
