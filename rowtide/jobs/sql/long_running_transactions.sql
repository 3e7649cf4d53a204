WITH transactions AS (
    SELECT txn_id, date_trunc('second', min(txn_begin)) AS began, count(DISTINCT change_id) AS change_count,
        max(change_id) AS committed_as
    FROM customer_feed GROUP BY 1
)
SELECT txn_id, strftime(began, '%Y-%m-%d %H:%M:%S') AS txn_time, change_count,
    date_diff('second', began, max(began) OVER (ORDER BY committed_as)) AS open_seconds
FROM transactions QUALIFY open_seconds >= 60
