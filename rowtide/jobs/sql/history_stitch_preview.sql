WITH chained AS (
    SELECT import_row,
        coalesce(lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, import_row), valid_to) AS new_valid_to
    FROM legacy_history WHERE id IS NOT NULL AND valid_from < valid_to
), result AS (
    SELECT import_row, id, valid_from, valid_to, new_valid_to, CASE
        WHEN new_valid_to IS NULL THEN 'drop'
        WHEN new_valid_to = valid_from THEN 'empty'
        WHEN new_valid_to < valid_to THEN 'shorten'
        WHEN new_valid_to = valid_to THEN 'keep'
        ELSE 'extend' END AS action
    FROM legacy_history LEFT JOIN chained USING (import_row)
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to,
    strftime(new_valid_to, '%Y-%m-%d %H:%M:%S') AS new_valid_to
)
FROM result
