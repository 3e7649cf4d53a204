WITH stored AS (
    SELECT 'current' AS side, * FROM customer_current
    UNION ALL
    SELECT 'history', * FROM customer_history
)
SELECT c_mktsegment,
    count(DISTINCT c_custkey) FILTER (side = 'current') AS live_now,
    count(DISTINCT c_custkey) FILTER (
        c_valid_from <= TIMESTAMP '2026-01-01' AND c_valid_to > TIMESTAMP '2026-01-01'
    ) AS live_then,
    count(DISTINCT c_custkey) AS ever_seen
FROM stored WHERE c_valid_from < c_valid_to GROUP BY 1
