SELECT id, if(id IS NULL, 'null_key', 'duplicate') AS problem,
    count(*) AS row_count, count(DISTINCT legacy_customers) AS distinct_rows
FROM legacy_customers GROUP BY id HAVING id IS NULL OR count(*) > 1
