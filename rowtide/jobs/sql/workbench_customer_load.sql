WITH source AS (
    SELECT *, try_cast(c_acctbal::VARCHAR AS DECIMAL(19, 4)) AS balance FROM customer
)
SELECT c_custkey, c_mktsegment, c_nationkey, c_name,
    NULL::VARCHAR AS c_address, NULL::VARCHAR AS c_phone, NULL::VARCHAR AS c_email,
    balance AS c_acctbal, NULL::VARCHAR AS c_comment,
    '2026-11-01 00:00:00' AS c_valid_from, '9999-12-31 23:59:59' AS c_valid_to
FROM source
WHERE c_nationkey IS NOT NULL AND coalesce(length(c_name), 0) <= 25 AND coalesce(length(c_mktsegment), 0) <= 10
    AND (source.c_acctbal IS NULL OR balance IS NOT NULL)
