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
), latest AS (
    SELECT * FROM judged WHERE (change_time < boundary) IS NOT TRUE AND change_time <= TIMESTAMP '2026-11-04'
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY change_id DESC) = 1
), state AS (
    SELECT c_mktsegment, c_acctbal FROM latest WHERE op <> 'delete'
    UNION ALL
    SELECT c_mktsegment, c_acctbal FROM customer_current ANTI JOIN latest USING (c_custkey)
)
SELECT c_mktsegment, count(*) AS accounts, sum(c_acctbal)::DECIMAL(29, 4) AS total_balance FROM state GROUP BY 1
