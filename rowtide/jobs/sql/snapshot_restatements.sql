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
    SELECT c_custkey, change_id, change_time, txn_id, CASE WHEN op IS DISTINCT FROM 'delete' THEN
        struct_pack(c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email, c_acctbal, c_comment, c_role)
    END AS state
    FROM (FROM accepted UNION ALL BY NAME SELECT *, c_valid_from AS change_time FROM customer_current)
), publications AS (
    SELECT midnight, min(change_id) AS published_before
    FROM generate_series(TIMESTAMP '2026-11-01', TIMESTAMP '2026-11-07', INTERVAL 1 DAY) AS days(midnight)
    JOIN accepted ON change_time > midnight GROUP BY midnight
), published AS (
    SELECT midnight, c_custkey, state AS was
    FROM publications JOIN states ON change_time <= midnight WHERE (change_id >= published_before) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY midnight, c_custkey ORDER BY change_id DESC NULLS LAST) = 1
), final AS (
    SELECT midnight, c_custkey, txn_id, state FROM publications JOIN states ON change_time <= midnight
    QUALIFY row_number() OVER (PARTITION BY midnight, c_custkey ORDER BY change_id DESC NULLS LAST) = 1
)
SELECT midnight::DATE AS snapshot_date, c_custkey,
    CASE WHEN was IS NULL THEN 'appeared' WHEN state IS NULL THEN 'vanished' ELSE 'changed' END AS kind,
    txn_id, was.c_acctbal AS published_balance, state.c_acctbal AS final_balance
FROM final LEFT JOIN published USING (midnight, c_custkey)
WHERE was IS DISTINCT FROM state
