WITH steps AS (
    SELECT *, stepped_at - lag(stepped_at) OVER (PARTITION BY production_id ORDER BY stepped_at) AS pause
    FROM (SELECT DISTINCT * FROM production_steps) WHERE production_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 300 SECOND) OVER (PARTITION BY production_id ORDER BY stepped_at) AS run
    FROM steps
)
SELECT production_id, min(stepped_at) AS run_start, max(stepped_at) AS run_end, count(*) AS step_count
FROM numbered GROUP BY production_id, run
