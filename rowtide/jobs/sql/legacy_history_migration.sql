WITH kept AS (
    SELECT * EXCLUDE (import_row) FROM legacy_history
    WHERE id IS NOT NULL AND valid_from < valid_to AND valid_to <= TIMESTAMP '2026-11-01'
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY import_row DESC) = 1
), past AS (
    SELECT * REPLACE (coalesce(lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from), valid_to) AS valid_to)
    FROM kept
), live AS (
    SELECT * FROM (SELECT DISTINCT * FROM legacy_customers)
    WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
), result AS (
    SELECT 'current' AS side, * REPLACE (
        coalesce((SELECT max(valid_to) FROM past WHERE id = live.id), valid_from) AS valid_from,
        TIMESTAMP '9999-12-31 23:59:59' AS valid_to
    )
    FROM live
    UNION ALL
    SELECT 'history', * FROM past
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to
)
FROM result
