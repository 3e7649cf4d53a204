WITH latest AS (
    SELECT * FROM events WHERE date_trunc('second', ts) <= TIMESTAMP '2024-01-15'
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY date_trunc('second', ts) DESC, event_id DESC, ts DESC, event_type DESC, value DESC
    ) = 1
)
SELECT c_mktsegment, count(*) AS accounts,
    sum(try_cast(value::VARCHAR AS DECIMAL(19, 4)))::DECIMAL(29, 4) AS total_value
FROM latest JOIN customer ON c_custkey = user_id
WHERE event_type IS DISTINCT FROM 'error' GROUP BY 1
