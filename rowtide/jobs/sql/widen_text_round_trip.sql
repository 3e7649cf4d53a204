WITH loaded AS (
    SELECT c_custkey, c_name, coalesce(c_acctbal < 0, false) AS overdrawn FROM customer WHERE length(c_name) <= 20
), steps (overdrawn, side, new_name, c_valid_from, c_valid_to) AS (
    VALUES
        (false, 'current', NULL, TIMESTAMP '2026-11-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59'),
        (true, 'history', NULL, TIMESTAMP '2026-11-01 00:00:00', TIMESTAMP '2026-11-01 06:00:00'),
        (true, 'history', repeat('A', 60), TIMESTAMP '2026-11-01 06:00:00', TIMESTAMP '2026-11-01 07:00:00'),
        (true, 'current', repeat('B', 20), TIMESTAMP '2026-11-01 07:00:00', TIMESTAMP '9999-12-31 23:59:59')
), result AS (
    SELECT side, c_custkey, coalesce(new_name, c_name) AS c_name,
        coalesce(length(new_name) > 20, false) AS blocks_narrowing,
        if(bool_or(overdrawn) OVER (), 100, 20) AS declared_length, c_valid_from, c_valid_to
    FROM loaded JOIN steps USING (overdrawn)
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
