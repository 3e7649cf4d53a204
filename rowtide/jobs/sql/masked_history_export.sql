WITH updated AS (
    SELECT * FROM customer_current WHERE (c_acctbal < 0) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE ('overdrawn' AS c_comment, TIMESTAMP '2026-11-01 06:00:00' AS c_valid_from)
    FROM customer_current WHERE c_acctbal < 0
), stored AS (
    SELECT 'current' AS side, * FROM updated
    UNION ALL
    SELECT 'history', * FROM customer_history
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM customer_current WHERE c_acctbal < 0
), result AS (
    SELECT c_custkey, c_name,
        CASE WHEN length(c_phone) > 7 THEN left(c_phone, 2) || 'xxx' || right(c_phone, 5)
            WHEN c_phone IS NOT NULL THEN 'xxx' END AS c_phone,
        c_email, c_comment, c_valid_from, c_valid_to
    FROM stored WHERE c_valid_from < c_valid_to
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
