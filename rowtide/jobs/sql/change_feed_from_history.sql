WITH versions AS (
    SELECT DISTINCT * FROM (FROM customer_current UNION ALL FROM customer_history) WHERE c_valid_from < c_valid_to
), result AS (
    SELECT c_custkey, c_valid_from AS changed_at,
        CASE WHEN EXISTS (FROM versions WHERE c_custkey = this.c_custkey AND c_valid_to = this.c_valid_from)
            THEN 'update' ELSE 'insert' END AS op,
        c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email, c_acctbal, c_comment, c_role
    FROM versions AS this
    UNION ALL BY NAME
    SELECT c_custkey, c_valid_to AS changed_at, 'delete' AS op FROM versions AS this
    WHERE c_valid_to < TIMESTAMP '9999-12-31 23:59:59'
        AND NOT EXISTS (FROM versions WHERE c_custkey = this.c_custkey AND c_valid_from = this.c_valid_to)
)
SELECT * REPLACE (
    strftime(changed_at, '%Y-%m-%d %H:%M:%S') AS changed_at
)
FROM result
