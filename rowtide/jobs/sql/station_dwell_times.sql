WITH dwells AS (
    SELECT production_station_id, production_id, sum(date_diff('second', valid_from, valid_to)) AS seconds
    FROM production_history WHERE production_status_id BETWEEN 1 AND 700 AND valid_from < valid_to GROUP BY ALL
)
SELECT production_station_id, count(*) AS item_count, sum(seconds)::BIGINT AS total_seconds,
    median(seconds::DOUBLE) AS median_seconds, max(seconds)::BIGINT AS max_seconds
FROM dwells GROUP BY 1
