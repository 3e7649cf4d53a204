WITH claimed AS (
    SELECT production_id FROM production_line WHERE production_status_id = 0 ORDER BY 1 LIMIT 50
), updated AS (
    SELECT * FROM production_line AS line WHERE (production_id IN (FROM claimed)) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE (
        production_status_id + 1 AS production_status_id,
        production_station_id + (line.production_status_id + 1) % 2 AS production_station_id,
        TIMESTAMP '2026-11-01 06:00:00' AS valid_from
    )
    FROM production_line AS line WHERE production_id IN (FROM claimed)
), result AS (
    SELECT 'current' AS side, * FROM updated
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS valid_to)
    FROM production_line WHERE production_id IN (FROM claimed)
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to
)
FROM result
