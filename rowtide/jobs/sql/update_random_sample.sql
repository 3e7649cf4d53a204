WITH source AS (
    SELECT c_custkey FROM customer_current ORDER BY md5('42:' || c_custkey) LIMIT 10
), updated AS (
    SELECT * FROM customer_current WHERE (c_custkey IN (SELECT c_custkey FROM source)) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE ('picked for audit' AS c_comment, TIMESTAMP '2026-11-01 06:00:00' AS c_valid_from)
    FROM customer_current WHERE c_custkey IN (SELECT c_custkey FROM source)
), result AS (
    SELECT 'current' AS side, * FROM updated
    UNION ALL
    SELECT 'history', * FROM customer_history
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS c_valid_to)
    FROM customer_current WHERE c_custkey IN (SELECT c_custkey FROM source)
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
