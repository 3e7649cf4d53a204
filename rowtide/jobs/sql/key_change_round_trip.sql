WITH movers AS (
    SELECT * FROM customer_current
    WHERE c_mktsegment = 'HOUSEHOLD' AND c_custkey + 100000 NOT IN (SELECT c_custkey FROM customer_current)
), result AS (
    SELECT 'current' AS side, * FROM customer_current ANTI JOIN movers USING (c_custkey)
    UNION ALL
    SELECT 'current', * REPLACE (NULL AS c_email, TIMESTAMP '2026-11-01 09:00:00' AS c_valid_from) FROM movers
    UNION ALL
    SELECT 'history', * FROM customer_history
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM movers
    UNION ALL
    SELECT 'history', * REPLACE (
        c_custkey + 100000 AS c_custkey,
        TIMESTAMP '2026-11-01 06:00:00' AS c_valid_from, TIMESTAMP '2026-11-01 07:00:00' AS c_valid_to
    )
    FROM movers
    UNION ALL
    SELECT 'history', * REPLACE (
        TIMESTAMP '2026-11-01 07:00:00' AS c_valid_from, TIMESTAMP '2026-11-01 08:00:00' AS c_valid_to
    )
    FROM movers
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
