WITH versions AS (
    FROM customer_current UNION ALL FROM customer_history
), earlier AS (
    SELECT * EXCLUDE (c_valid_from, c_valid_to) FROM versions
    WHERE c_valid_from <= TIMESTAMP '2026-01-01' AND c_valid_to > TIMESTAMP '2026-01-01'
), later AS (
    SELECT * EXCLUDE (c_valid_from, c_valid_to) FROM versions
    WHERE c_valid_from <= TIMESTAMP '2026-07-01' AND c_valid_to > TIMESTAMP '2026-07-01'
)
SELECT 'before' AS only_in, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT 'after', * FROM (FROM later EXCEPT FROM earlier)
