WITH picked AS (
    SELECT production_id FROM production_line WHERE production_status_id > 0
    ORDER BY md5('42:' || production_id) LIMIT 100
), versions AS (
    SELECT * FROM (FROM production_line UNION ALL FROM production_history) WHERE valid_from < valid_to
    AND production_id IN (FROM picked)
), result AS (
    SELECT 'all' AS scan, * FROM versions
    UNION ALL
    SELECT 'as_of', * FROM versions
    WHERE valid_from <= TIMESTAMP '2026-10-31 23:45:00' AND valid_to > TIMESTAMP '2026-10-31 23:45:00'
    UNION ALL
    SELECT 'from_to', * FROM versions
    WHERE valid_from < TIMESTAMP '2026-10-31 23:55:00' AND valid_to > TIMESTAMP '2026-10-31 23:50:00'
    UNION ALL
    SELECT 'contained_in', * FROM versions
    WHERE valid_from >= TIMESTAMP '2026-10-31 23:45:00' AND valid_to <= TIMESTAMP '2026-10-31 23:55:00'
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to
)
FROM result
