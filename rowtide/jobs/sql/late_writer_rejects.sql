WITH boundaries AS (
    SELECT c_custkey, coalesce(c_valid_from, last_end) AS stored_boundary
    FROM customer_current
    FULL JOIN (SELECT c_custkey, max(c_valid_to) AS last_end FROM customer_history GROUP BY 1) USING (c_custkey)
), valid AS (
    SELECT DISTINCT *, date_trunc('second', txn_begin)::TIMESTAMP AS change_time FROM customer_feed
    WHERE c_custkey IS NOT NULL AND (op = 'delete' OR c_nationkey IS NOT NULL)
), judged AS (
    SELECT *, greatest(stored_boundary, max(change_time) OVER (
        PARTITION BY c_custkey ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS boundary
    FROM valid LEFT JOIN boundaries USING (c_custkey)
), result AS (
    SELECT change_id, txn_id, c_custkey, change_time, boundary,
        date_diff('second', change_time, boundary) AS seconds_late
    FROM judged WHERE change_time < boundary
)
SELECT * REPLACE (
    strftime(change_time, '%Y-%m-%d %H:%M:%S') AS change_time,
    strftime(boundary, '%Y-%m-%d %H:%M:%S') AS boundary
)
FROM result
