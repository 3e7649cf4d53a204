WITH held AS (
    SELECT role_name FROM role_members WHERE login_name = 'clerk_01'
), chosen AS (
    SELECT c_custkey FROM customer_current WHERE c_acctbal < 0 AND (c_role IN (FROM held) OR 'db_owner' IN (FROM held))
), updated AS (
    SELECT * FROM customer_current WHERE (c_custkey IN (FROM chosen)) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE ('I-P' AS c_role, TIMESTAMP '2026-11-01 06:00:00' AS c_valid_from)
    FROM customer_current WHERE c_custkey IN (FROM chosen)
), result AS (
    SELECT 'current' AS side, * FROM updated
    UNION ALL
    SELECT 'history', * FROM customer_history
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM customer_current WHERE c_custkey IN (FROM chosen)
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
