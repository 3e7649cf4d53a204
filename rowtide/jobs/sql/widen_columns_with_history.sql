WITH live AS (
    SELECT * REPLACE (c_nationkey::BIGINT AS c_nationkey, c_acctbal::DECIMAL(28, 6) AS c_acctbal) FROM customer_current
), past AS (
    SELECT * REPLACE (c_nationkey::BIGINT AS c_nationkey, c_acctbal::DECIMAL(28, 6) AS c_acctbal) FROM customer_history
), updated AS (
    SELECT * FROM live WHERE (live.c_acctbal < 0) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE ((c_acctbal * 1.01)::DECIMAL(28, 6) AS c_acctbal, TIMESTAMP '2026-11-01 06:00:00' AS c_valid_from)
    FROM live WHERE live.c_acctbal < 0
), result AS (
    SELECT 'current' AS side, * FROM updated
    UNION ALL
    SELECT 'history', * FROM past
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM live WHERE c_acctbal < 0
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
