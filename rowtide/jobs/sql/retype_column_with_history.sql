WITH stored AS (
    SELECT 'current' AS side, id, zip AS zip_text FROM legacy_customers
    UNION ALL
    SELECT 'history', id, zip FROM legacy_history
), converted AS (
    SELECT *, CASE WHEN regexp_full_match(zip_text, ' *[+-]?[0-9]+ *') THEN try_cast(zip_text AS INT) END AS zip
    FROM stored
)
SELECT *, zip_text IS NOT NULL AND zip IS NULL AS lost FROM converted
