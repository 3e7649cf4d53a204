WITH steps AS (
    SELECT DISTINCT step_id, production_id, date_trunc('second', stepped_at) AS step_time FROM production_steps
), judged AS (
    SELECT *, greatest(valid_from, max(step_time) OVER (
        PARTITION BY production_id ORDER BY step_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS boundary
    FROM steps LEFT JOIN production_line USING (production_id)
), states AS (
    SELECT NULL AS step_id, * EXCLUDE (valid_to) FROM production_line
    UNION ALL
    SELECT step_id, production_id, production_date, production_station_id, production_employee_id,
        (production_status_id + row_number() OVER (PARTITION BY production_id ORDER BY step_id))::INT, step_time
    FROM judged WHERE valid_from IS NOT NULL AND step_time >= boundary
), versions AS (
    SELECT production_id, production_date,
        production_station_id + sum(if(step_id IS NULL, 0, production_status_id % 2)) OVER item::BIGINT
            AS production_station_id,
        production_employee_id, production_status_id, valid_from,
        lead(valid_from, 1, TIMESTAMP '9999-12-31 23:59:59') OVER item AS valid_to
    FROM states WINDOW item AS (PARTITION BY production_id ORDER BY step_id NULLS FIRST)
), result AS (
    SELECT if(year(valid_to) = 9999, 'current', 'history') AS side, * FROM versions
    UNION ALL
    SELECT 'history', * FROM production_history
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to
)
FROM result
