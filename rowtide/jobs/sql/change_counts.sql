SELECT production_id, count(*) AS history_rows, strftime(max(valid_to), '%Y-%m-%d %H:%M:%S') AS last_change,
    row_number() OVER (ORDER BY count(*) DESC, production_id) AS busy_rank
FROM production_history GROUP BY 1 HAVING count(*) > 1
