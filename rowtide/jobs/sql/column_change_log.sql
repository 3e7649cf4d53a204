WITH versions AS (
    SELECT DISTINCT * FROM (FROM customer_current UNION ALL FROM customer_history) WHERE c_valid_from < c_valid_to
), texts AS (
    SELECT * REPLACE (c_nationkey::VARCHAR AS c_nationkey, c_acctbal::VARCHAR AS c_acctbal) FROM versions
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email, c_acctbal, c_comment, c_role
    ))
)
SELECT earlier.c_custkey, strftime(earlier.c_valid_to, '%Y-%m-%d %H:%M:%S') AS changed_at, earlier.column_name,
    earlier.value AS old_value, later.value AS new_value
FROM cells AS earlier JOIN cells AS later
    ON later.c_custkey = earlier.c_custkey AND later.column_name = earlier.column_name
    AND later.c_valid_from = earlier.c_valid_to
WHERE earlier.value IS DISTINCT FROM later.value
