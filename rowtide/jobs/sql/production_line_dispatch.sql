WITH steps AS (
    SELECT DISTINCT step_id, date_trunc('second', stepped_at)::TIMESTAMP AS started,
        min(step_id) OVER (PARTITION BY worker, production_id) AS call_id
    FROM production_steps WHERE worker IS NOT NULL AND production_id IS NOT NULL
), calls AS (
    SELECT call_id, row_number() OVER (ORDER BY call_id) AS turn FROM steps GROUP BY call_id
), queue AS (
    SELECT production_id, valid_from, row_number() OVER (ORDER BY production_id) AS turn
    FROM production_line WHERE production_status_id = 0
), claims AS (
    FROM calls JOIN queue USING (turn)
), starts AS (
    SELECT production_id, NULL AS step_id, valid_from AS started FROM production_line
    UNION ALL
    SELECT production_id, step_id, started FROM steps JOIN claims USING (call_id)
    QUALIFY started >= greatest(valid_from, max(started) OVER (PARTITION BY call_id ORDER BY step_id))
), versions AS (
    SELECT production_id, started, lead(started) OVER item AS ended, row_number() OVER item - 1 AS steps_taken
    FROM starts WINDOW item AS (PARTITION BY production_id ORDER BY step_id NULLS FIRST)
)
SELECT if(ended IS NULL, 'current', 'history') AS side, production_id, production_date,
    production_station_id + (steps_taken + 1) // 2 AS production_station_id, production_employee_id,
    (production_status_id + steps_taken)::INTEGER AS production_status_id,
    strftime(started, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(coalesce(ended, line.valid_to), '%Y-%m-%d %H:%M:%S') AS valid_to, call_id
FROM versions JOIN production_line AS line USING (production_id) LEFT JOIN claims USING (production_id)
