WITH stored AS (
    SELECT 'current' AS side, * FROM customer_current
    UNION ALL
    SELECT 'history', * FROM customer_history
)
SELECT * EXCLUDE (c_valid_from, c_valid_to) FROM stored
