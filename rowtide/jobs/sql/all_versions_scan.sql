WITH versions AS (
    SELECT * FROM (FROM production_line UNION ALL FROM production_history) WHERE valid_from < valid_to
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to
)
FROM versions
