WITH versions AS (
    SELECT * FROM (FROM customer_current UNION ALL FROM customer_history) WHERE c_valid_from < c_valid_to
)
SELECT * EXCLUDE (c_valid_from, c_valid_to) FROM versions
