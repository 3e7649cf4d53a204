WITH versions AS (
    SELECT * FROM (FROM customer_current UNION ALL FROM customer_history) WHERE c_valid_from < c_valid_to
), result AS (
    SELECT * RENAME (c_name AS c_company_name) FROM versions
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
