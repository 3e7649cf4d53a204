WITH stored AS (
    FROM customer_history
    UNION ALL
    SELECT * REPLACE (if(c_acctbal < 0, TIMESTAMP '2026-11-01 06:00:00', c_valid_to) AS c_valid_to)
    FROM customer_current
    UNION ALL
    SELECT * REPLACE ('under review' AS c_name, TIMESTAMP '2026-11-01 06:00:00' AS c_valid_from)
    FROM customer_current WHERE c_acctbal < 0
), versions AS (
    SELECT c_custkey, c_name, c_phone, c_email, c_valid_from, c_valid_to FROM stored WHERE c_valid_from < c_valid_to
), result AS (
    SELECT 'clear' AS phase, * FROM versions
    UNION ALL
    SELECT 'masked', * REPLACE (
        CASE
            WHEN length(c_phone) > 7 THEN left(c_phone, 2) || 'xxx' || right(c_phone, 5)
            WHEN c_phone IS NOT NULL THEN 'xxx'
        END AS c_phone
    )
    FROM versions
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
