WITH result AS (
    SELECT 'current' AS side, c_custkey AS customer_id, * EXCLUDE (c_custkey) FROM customer_current
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
