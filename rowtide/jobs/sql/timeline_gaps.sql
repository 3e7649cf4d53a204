WITH versions AS (
    SELECT * FROM (FROM customer_current UNION ALL FROM customer_history) WHERE c_valid_from < c_valid_to
), stops AS (
    SELECT DISTINCT c_custkey, c_valid_to AS gap_from FROM versions AS this WHERE NOT EXISTS (
        FROM versions
        WHERE c_custkey = this.c_custkey AND c_valid_from <= this.c_valid_to AND c_valid_to > this.c_valid_to
    )
), result AS (
    SELECT c_custkey, gap_from, min(c_valid_from) AS gap_to, date_diff('second', gap_from, gap_to) AS gap_seconds
    FROM stops JOIN versions USING (c_custkey) WHERE c_valid_from > gap_from GROUP BY 1, 2
)
SELECT * REPLACE (
    strftime(gap_from, '%Y-%m-%d %H:%M:%S') AS gap_from,
    strftime(gap_to, '%Y-%m-%d %H:%M:%S') AS gap_to
)
FROM result
