WITH versions AS (
    FROM customer_current UNION ALL FROM customer_history
)
SELECT instant::DATE AS snapshot_date, c_mktsegment,
    count(*) AS accounts, sum(c_acctbal)::DECIMAL(29, 4) AS total_balance
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-11-01', INTERVAL 1 MONTH) AS months (instant)
JOIN versions ON c_valid_from <= instant AND instant < c_valid_to
GROUP BY ALL
