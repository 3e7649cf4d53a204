WITH live AS (
    SELECT * EXCLUDE (c_valid_from, c_valid_to), 'unknown' AS c_update_user, c_valid_from, c_valid_to
    FROM customer_current
), past AS (
    SELECT * EXCLUDE (c_valid_from, c_valid_to), 'unknown' AS c_update_user, c_valid_from, c_valid_to
    FROM customer_history
), updated AS (
    SELECT * FROM live WHERE (c_acctbal < 0) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE ('overdrawn' AS c_comment, TIMESTAMP '2026-11-01 06:00:00' AS c_valid_from)
    FROM live WHERE c_acctbal < 0
), stamped AS (
    SELECT * FROM updated WHERE (c_acctbal < 0) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE ('clerk_01' AS c_update_user, TIMESTAMP '2026-11-01 06:00:00' AS c_valid_from)
    FROM updated WHERE c_acctbal < 0
), result AS (
    SELECT 'current' AS side, * FROM stamped
    UNION ALL
    SELECT 'history', * FROM past
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM live WHERE c_acctbal < 0
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM updated WHERE c_acctbal < 0
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
