WITH busiest AS (
    SELECT c_custkey, count(*) AS history_rows FROM customer_history GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
), versions AS (
    SELECT * FROM (FROM customer_current UNION ALL FROM customer_history) WHERE c_valid_from < c_valid_to
), result AS (
    SELECT c_custkey, history_rows, c_name, c_email, c_acctbal, c_valid_from, c_valid_to
    FROM versions JOIN busiest USING (c_custkey)
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
