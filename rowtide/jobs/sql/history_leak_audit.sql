WITH logins AS (
    SELECT login_name, list(role_name) AS roles FROM role_members GROUP BY 1
), stored AS (
    SELECT 'current' AS side, * FROM customer_current
    UNION ALL
    SELECT 'history', * FROM customer_history
), judged AS (
    SELECT *, list_contains(roles, 'db_owner') OR list_contains(roles, c_role) IS TRUE AS allowed
    FROM logins LEFT JOIN stored ON c_valid_from < c_valid_to
)
SELECT login_name,
    count(*) FILTER (side = 'current' AND allowed) AS live_allowed,
    count(*) FILTER (side = 'history' AND allowed) AS history_allowed,
    count(*) FILTER (side = 'history' AND NOT allowed) AS history_leaked,
    count(DISTINCT c_custkey) FILTER (side = 'history' AND NOT allowed) AS customers_leaked
FROM judged GROUP BY 1
