WITH updated AS (
    SELECT * FROM customer_current WHERE (c_acctbal < 1000) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE ('closing' AS c_comment, TIMESTAMP '2026-11-01 06:00:00' AS c_valid_from)
    FROM customer_current WHERE c_acctbal < 1000
), stored AS (
    SELECT 'current' AS side, * FROM updated WHERE (c_acctbal < 0) IS NOT TRUE
    UNION ALL
    SELECT 'history', * FROM customer_history
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM customer_current WHERE c_acctbal < 1000
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM updated WHERE c_acctbal < 0
), result AS (
    SELECT *, c_valid_from < c_valid_to AS visible FROM stored
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
