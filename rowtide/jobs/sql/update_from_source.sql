WITH source AS (
    SELECT * FROM customer_feed WHERE op = 'update' AND c_custkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY change_id DESC) = 1
), result AS (
    SELECT 'current' AS side, * FROM customer_current ANTI JOIN source USING (c_custkey)
    UNION ALL
    SELECT 'current', live.* REPLACE (
        source.c_address AS c_address, source.c_phone AS c_phone, source.c_email AS c_email,
        TIMESTAMP '2026-11-08' AS c_valid_from
    )
    FROM customer_current AS live JOIN source USING (c_custkey)
    UNION ALL
    SELECT 'history', * FROM customer_history
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-08' AS c_valid_to)
    FROM customer_current WHERE c_custkey IN (SELECT c_custkey FROM source)
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
