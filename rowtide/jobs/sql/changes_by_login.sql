WITH changes AS (
    SELECT DISTINCT *, c_role IS NOT NULL AND NOT EXISTS (
        FROM role_members WHERE login_name = feed.login_name AND role_name IN (feed.c_role, 'db_owner')
    ) AS is_foreign
    FROM customer_feed AS feed
)
SELECT coalesce(login_name, 'unknown') AS login_name, txn_begin::DATE AS change_date,
    count(*) FILTER (op = 'insert') AS inserts,
    count(*) FILTER (op = 'update') AS updates,
    count(*) FILTER (op = 'delete') AS deletes,
    count(DISTINCT txn_id) AS transactions,
    count(DISTINCT c_custkey) AS customers,
    count(*) FILTER (is_foreign) AS foreign_role_changes
FROM changes GROUP BY 1, 2
