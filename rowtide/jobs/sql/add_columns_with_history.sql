WITH live AS (
    SELECT * EXCLUDE (c_valid_from, c_valid_to), NULL::VARCHAR AS c_fax, 'not given' AS c_mobile,
        c_valid_from, c_valid_to
    FROM customer_current
), past AS (
    SELECT * EXCLUDE (c_valid_from, c_valid_to), NULL::VARCHAR AS c_fax, 'not given' AS c_mobile,
        c_valid_from, c_valid_to
    FROM customer_history
), with_fax AS (
    SELECT * REPLACE ('0800-900800' AS c_fax, TIMESTAMP '2026-11-01 06:00:00' AS c_valid_from) FROM live
), with_mobile AS (
    SELECT * REPLACE ('0170-12312390' AS c_mobile, TIMESTAMP '2026-11-01 07:00:00' AS c_valid_from) FROM with_fax
), result AS (
    SELECT 'current' AS side, * FROM with_mobile
    UNION ALL
    SELECT 'history', * FROM past
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM live
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 07:00:00' AS c_valid_to)
    FROM with_fax
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
