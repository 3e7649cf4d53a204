WITH stored AS (
    SELECT 'current' AS side, * FROM customer_current
    UNION ALL
    SELECT 'history', * FROM customer_history
    -- A row of nulls keeps an empty side in the result.
    UNION ALL BY NAME
    SELECT unnest(['current', 'history']) AS side
), cells AS (
    SELECT side, 'c_mktsegment' AS column_name, 10 AS declared_length, c_mktsegment AS value FROM stored
    UNION ALL
    SELECT side, 'c_name', 100, c_name FROM stored
    UNION ALL
    SELECT side, 'c_address', 40, c_address FROM stored
    UNION ALL
    SELECT side, 'c_phone', 15, c_phone FROM stored
    UNION ALL
    SELECT side, 'c_email', 255, c_email FROM stored
    UNION ALL
    SELECT side, 'c_comment', 118, c_comment FROM stored
    UNION ALL
    SELECT side, 'c_role', 3, c_role FROM stored
)
SELECT side, column_name, declared_length,
    max(strlen(value))::INT AS max_bytes, max(length(rtrim(value, ' ')))::INT AS max_chars
FROM cells GROUP BY ALL
