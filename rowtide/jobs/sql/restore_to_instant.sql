WITH target AS (
    SELECT * EXCLUDE (c_valid_from, c_valid_to) FROM (FROM customer_current UNION ALL FROM customer_history)
    WHERE c_valid_from <= TIMESTAMP '2026-07-01' AND c_valid_to > TIMESTAMP '2026-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY c_custkey
        ORDER BY c_valid_from DESC, c_valid_to DESC, c_mktsegment DESC, c_nationkey DESC, c_name DESC, c_address DESC,
            c_phone DESC, c_email DESC, c_acctbal DESC, c_comment DESC, c_role DESC
    ) = 1
), live AS (
    SELECT * EXCLUDE (c_valid_from, c_valid_to) FROM customer_current
), untouched AS (
    FROM live INTERSECT FROM target
), result AS (
    SELECT 'current' AS side, * FROM customer_current SEMI JOIN untouched USING (c_custkey)
    UNION ALL
    SELECT 'current', *, TIMESTAMP '2026-11-01 06:00:00', TIMESTAMP '9999-12-31 23:59:59'
    FROM (FROM target EXCEPT FROM live)
    UNION ALL
    SELECT 'history', * FROM customer_history
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM customer_current ANTI JOIN untouched USING (c_custkey)
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
