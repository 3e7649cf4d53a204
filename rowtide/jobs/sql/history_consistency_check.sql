WITH proper AS (
    SELECT * FROM legacy_history WHERE id IS NOT NULL AND valid_from < valid_to
)
SELECT import_row, 'missing' AS problem, id FROM legacy_history
WHERE id IS NULL OR valid_from IS NULL OR valid_to IS NULL
UNION ALL
SELECT import_row, 'inverted', id FROM legacy_history WHERE valid_to < valid_from
UNION ALL
SELECT import_row, 'future', id FROM legacy_history WHERE valid_to > TIMESTAMP '2026-11-01'
UNION ALL
SELECT import_row, 'overlap', id FROM proper AS this WHERE EXISTS (
    FROM proper AS earlier
    WHERE earlier.id = this.id AND earlier.valid_to > this.valid_from
        AND (earlier.valid_from, earlier.import_row) < (this.valid_from, this.import_row)
)
UNION ALL
SELECT import_row, 'overlaps_live', id FROM proper AS this
WHERE valid_to > (SELECT min(valid_from) FROM legacy_customers WHERE id = this.id)
