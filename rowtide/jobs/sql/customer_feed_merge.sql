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
), accepted AS (
    SELECT *, lead(change_time) OVER (PARTITION BY c_custkey ORDER BY change_id) AS next_time
    FROM judged WHERE (change_time < boundary) IS NOT TRUE
), firsts AS (
    SELECT c_custkey, min(change_time) AS first_time FROM accepted GROUP BY 1
), result AS (
    SELECT if(next_time IS NULL, 'current', 'history') AS side,
        c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email, c_acctbal, c_comment, c_role,
        change_time AS c_valid_from, coalesce(next_time, TIMESTAMP '9999-12-31 23:59:59') AS c_valid_to
    FROM accepted WHERE op <> 'delete'
    UNION ALL
    SELECT if(first_time IS NULL, 'current', 'history'), live.* REPLACE (coalesce(first_time, c_valid_to) AS c_valid_to)
    FROM customer_current AS live LEFT JOIN firsts USING (c_custkey)
    UNION ALL
    SELECT 'history', * FROM customer_history
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
