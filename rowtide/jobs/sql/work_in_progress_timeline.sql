WITH versions AS (
    SELECT * FROM (FROM production_line UNION ALL FROM production_history) WHERE valid_from < valid_to
    AND production_status_id BETWEEN 1 AND 700
), bounds AS (
    SELECT valid_from AS instant, 1 AS step FROM versions UNION ALL SELECT valid_to, -1 FROM versions
), levels AS (
    SELECT DISTINCT instant, sum(step) OVER (ORDER BY instant)::BIGINT AS in_work FROM bounds
), changes AS (
    SELECT * FROM levels QUALIFY in_work IS DISTINCT FROM lag(in_work) OVER (ORDER BY instant)
), result AS (
    SELECT instant AS valid_from, lead(instant) OVER (ORDER BY instant) AS valid_to, in_work
    FROM changes QUALIFY in_work > 0
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to
)
FROM result
