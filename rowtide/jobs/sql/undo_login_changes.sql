WITH boundaries AS (
    SELECT c_custkey, coalesce(c_valid_from, last_end) AS stored_boundary
    FROM customer_current
    FULL JOIN (SELECT c_custkey, max(c_valid_to) AS last_end FROM customer_history GROUP BY 1) USING (c_custkey)
), valid AS (
    SELECT DISTINCT *, date_trunc('second', txn_begin)::TIMESTAMP AS change_time FROM customer_feed
    WHERE c_custkey IS NOT NULL AND (op = 'delete' OR c_nationkey IS NOT NULL)
), accepted AS (
    FROM valid LEFT JOIN boundaries USING (c_custkey)
    QUALIFY change_time >= greatest(stored_boundary, max(change_time) OVER (PARTITION BY c_custkey ORDER BY change_id))
), states AS (
    SELECT c_custkey, change_id, change_time, login_name, CASE WHEN op IS DISTINCT FROM 'delete' THEN
        struct_pack(c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email, c_acctbal, c_comment, c_role)
    END AS state
    FROM (FROM accepted UNION ALL BY NAME SELECT *, c_valid_from AS change_time FROM customer_current)
), compared AS (
    SELECT c_custkey, lag(state) OVER in_order AS target, last_value(state) OVER from_here AS merged,
        bool_or(login_name IS DISTINCT FROM 'svc_billing') OVER from_here AS is_overtaken
    FROM states
    WINDOW in_order AS (PARTITION BY c_custkey ORDER BY change_id NULLS FIRST),
        from_here AS (
            PARTITION BY c_custkey ORDER BY change_id NULLS FIRST ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        )
    QUALIFY change_id = min(change_id) FILTER (login_name = 'svc_billing') OVER (PARTITION BY c_custkey)
), judged AS (
    SELECT *, CASE WHEN is_overtaken THEN 'conflict' WHEN merged IS NOT DISTINCT FROM target THEN 'unchanged'
        ELSE 'undone' END AS outcome
    FROM compared JOIN (SELECT c_custkey, max(change_time) AS last_time FROM accepted GROUP BY 1) USING (c_custkey)
), result AS (
    SELECT c_custkey, outcome, if(outcome = 'undone', target, merged) AS live,
        if(outcome = 'undone', (SELECT max(change_time) FROM accepted) + INTERVAL 1 SECOND, last_time) AS since
    FROM judged
)
SELECT c_custkey, outcome, live.*, if(live IS NULL, NULL, strftime(since, '%Y-%m-%d %H:%M:%S')) AS c_valid_from
FROM result
