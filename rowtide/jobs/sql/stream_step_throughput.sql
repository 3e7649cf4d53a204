SELECT time_bucket(INTERVAL 5 MINUTE, stepped_at) AS slot_start, worker,
    count(*) AS step_count, min(stepped_at) AS first_step, max(stepped_at) AS last_step
FROM (SELECT DISTINCT * FROM production_steps) GROUP BY ALL
