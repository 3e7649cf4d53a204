WITH result AS (
    SELECT 'current' AS side, * FROM production_line WHERE production_status_id <= 700
    UNION ALL
    SELECT 'history', * FROM production_history
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS valid_to)
    FROM production_line WHERE production_status_id > 700
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to
)
FROM result
