WITH result AS (
    SELECT if(valid_to <= TIMESTAMP '2026-05-01', 'archive', 'history') AS store, * FROM production_history
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to
)
FROM result
