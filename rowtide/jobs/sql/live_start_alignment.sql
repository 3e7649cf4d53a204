WITH ends AS (
    SELECT id, valid_to AS last_end FROM legacy_history
    WHERE valid_from < valid_to AND valid_to <= TIMESTAMP '2026-11-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, import_row DESC) = 1
), result AS (
    SELECT id, valid_from AS old_valid_from, coalesce(last_end, valid_from) AS valid_from
    FROM legacy_customers LEFT JOIN ends USING (id)
)
SELECT * REPLACE (
    strftime(old_valid_from, '%Y-%m-%d %H:%M:%S') AS old_valid_from,
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from
)
FROM result
