WITH clipped AS (
    SELECT *, date_diff(
        'second', greatest(c_valid_from, TIMESTAMP '2025-01-01'), least(c_valid_to, TIMESTAMP '2026-01-01')
    ) AS seconds
    FROM (FROM customer_current UNION ALL FROM customer_history)
)
SELECT c_custkey, sum(seconds)::BIGINT AS covered_seconds,
    sum(c_acctbal::DECIMAL(38, 4) * seconds)::DOUBLE / sum(seconds) AS avg_balance,
    min(c_acctbal) AS min_balance, max(c_acctbal) AS max_balance
FROM clipped WHERE seconds > 0 AND c_acctbal IS NOT NULL GROUP BY 1
