WITH held AS (
    SELECT role_name FROM role_members WHERE login_name = 'clerk_01'
), stored AS (
    SELECT 'current' AS side, * FROM customer_current
    UNION ALL
    SELECT 'history', * FROM customer_history
), result AS (
    SELECT * FROM stored WHERE c_valid_from < c_valid_to AND (c_role IN (FROM held) OR 'db_owner' IN (FROM held))
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
