WITH held AS (
    SELECT role_name FROM role_members WHERE login_name = 'clerk_01'
), filled AS (
    -- A lower-case letter sorts just before its capital, so these bounds ignore case.
    SELECT * REPLACE (coalesce(c_role, CASE
        WHEN c_name COLLATE en < 'i' THEN 'A-H' WHEN c_name COLLATE en < 'q' THEN 'I-P' ELSE 'Q-Z' END
    ) AS c_role)
    FROM customer_current
), chosen AS (
    SELECT c_custkey FROM filled WHERE c_acctbal < 0 AND (c_role IN (FROM held) OR 'db_owner' IN (FROM held))
), handed_over AS (
    SELECT * FROM filled WHERE (c_custkey IN (FROM chosen)) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE ('I-P' AS c_role, TIMESTAMP '2026-11-01 06:00:00' AS c_valid_from)
    FROM filled WHERE c_custkey IN (FROM chosen)
), passed_on AS (
    SELECT * FROM handed_over WHERE (c_custkey IN (FROM chosen)) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE ('Q-Z' AS c_role, TIMESTAMP '2026-11-01 07:00:00' AS c_valid_from)
    FROM handed_over WHERE c_custkey IN (FROM chosen)
), stored AS (
    SELECT 'current' AS side, * FROM passed_on
    UNION ALL
    SELECT 'history', * FROM customer_history
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM filled WHERE c_custkey IN (FROM chosen)
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 07:00:00' AS c_valid_to)
    FROM handed_over WHERE c_custkey IN (FROM chosen)
), result AS (
    SELECT c_custkey, c_name, c_role, c_valid_from, c_valid_to FROM stored
    WHERE c_valid_from < c_valid_to AND (c_role IN (FROM held) OR 'db_owner' IN (FROM held))
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
