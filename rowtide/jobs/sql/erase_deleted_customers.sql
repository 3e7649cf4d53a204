WITH result AS (
    SELECT * FROM customer_history SEMI JOIN customer_current USING (c_custkey)
    UNION ALL
    SELECT * REPLACE (NULL AS c_name, NULL AS c_address, NULL AS c_phone, NULL AS c_email, NULL AS c_comment)
    FROM customer_history ANTI JOIN customer_current USING (c_custkey)
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
