WITH stored AS (
    SELECT 'current' AS side, * FROM production_line
    UNION ALL
    SELECT 'history', * FROM production_history
), result AS (
    SELECT *, dense_rank() OVER (PARTITION BY production_id ORDER BY valid_from DESC, valid_to DESC) AS recency
    FROM stored
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to
)
FROM result
