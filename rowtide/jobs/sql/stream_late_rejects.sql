WITH steps AS (
    SELECT DISTINCT step_id, production_id, date_trunc('second', stepped_at) AS step_time FROM production_steps
), judged AS (
    SELECT *, greatest(valid_from, max(step_time) OVER (
        PARTITION BY production_id ORDER BY step_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS boundary
    FROM steps LEFT JOIN production_line USING (production_id)
), result AS (
    SELECT step_id, production_id, step_time,
        CASE WHEN production_id IS NULL THEN 'null_key' WHEN valid_from IS NULL THEN 'not_live' ELSE 'late' END
            AS reason,
        if(valid_from IS NULL, NULL, boundary) AS boundary
    FROM judged WHERE valid_from IS NULL OR step_time < judged.boundary
)
SELECT * REPLACE (
    strftime(step_time, '%Y-%m-%d %H:%M:%S') AS step_time,
    strftime(boundary, '%Y-%m-%d %H:%M:%S') AS boundary
)
FROM result
