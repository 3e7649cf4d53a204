WITH filled AS (
    -- A lower-case letter sorts just before its capital, so these bounds ignore case.
    SELECT * REPLACE (coalesce(c_role, CASE
        WHEN c_name COLLATE en < 'i' THEN 'A-H' WHEN c_name COLLATE en < 'q' THEN 'I-P' ELSE 'Q-Z' END
    ) AS c_role)
    FROM customer_current
), result AS (
    SELECT c_custkey, c_name, c_role, c_valid_from, c_valid_to FROM filled
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
