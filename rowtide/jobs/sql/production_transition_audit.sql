WITH states AS (
    SELECT DISTINCT production_id, valid_from, valid_to, production_status_id AS new_status
    FROM (FROM production_line UNION ALL FROM production_history)
), steps AS (
    SELECT *, lag(new_status) OVER (PARTITION BY production_id ORDER BY valid_from, valid_to, new_status) AS old_status
    FROM states
)
SELECT production_id, strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS changed_at, old_status, new_status, CASE
    WHEN new_status = old_status THEN 'same'
    WHEN new_status = 0 THEN 'reset'
    WHEN new_status < old_status THEN 'back'
    ELSE 'skip' END AS kind
FROM steps WHERE new_status <> old_status + 1
