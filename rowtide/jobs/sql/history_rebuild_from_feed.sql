WITH valid AS (
    SELECT DISTINCT *, date_trunc('day', txn_begin)::TIMESTAMP AS change_time FROM customer_feed
    WHERE c_custkey IS NOT NULL AND (op = 'delete' OR c_nationkey IS NOT NULL)
), ordered AS (
    SELECT *, lead(change_time) OVER (PARTITION BY c_custkey ORDER BY change_time, change_id) AS next_time FROM valid
), result AS (
    SELECT if(next_time IS NULL, 'current', 'history') AS side,
        c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email, c_acctbal, c_comment, c_role,
        change_time AS c_valid_from, coalesce(next_time, TIMESTAMP '9999-12-31 23:59:59') AS c_valid_to
    FROM ordered WHERE op <> 'delete'
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
