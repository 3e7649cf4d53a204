WITH stored AS (
    SELECT 'customer' AS pair, 'current' AS side, c_custkey AS id, c_valid_from AS opens, c_valid_to AS closes
    FROM customer_current
    UNION ALL
    SELECT 'customer', 'history', c_custkey, c_valid_from, c_valid_to FROM customer_history
    UNION ALL
    SELECT 'production', 'current', production_id, valid_from, valid_to FROM production_line
    UNION ALL
    SELECT 'production', 'history', production_id, valid_from, valid_to FROM production_history
)
SELECT pair, side, strftime(closes, '%Y-%m') AS end_month, count(*) AS row_count,
    count(*) FILTER (opens = closes) AS zero_length_rows, count(DISTINCT id) AS key_count
FROM stored GROUP BY ALL
