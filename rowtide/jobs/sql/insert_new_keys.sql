WITH result AS (
    FROM customer_current
    UNION ALL
    SELECT c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email, c_acctbal, c_comment, c_role,
        TIMESTAMP '2026-11-08', TIMESTAMP '9999-12-31 23:59:59'
    FROM customer_feed ANTI JOIN customer_current USING (c_custkey)
    WHERE op = 'insert' AND c_custkey IS NOT NULL AND c_nationkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY change_id) = 1
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
