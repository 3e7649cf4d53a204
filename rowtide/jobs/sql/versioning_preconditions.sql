WITH pairs AS (
    SELECT unnest(['customer', 'production', 'legacy']) AS pair
), live AS (
    SELECT 'customer' AS pair, c_custkey AS id, c_valid_from AS opens, c_valid_to AS closes FROM customer_current
    UNION ALL
    SELECT 'production' AS pair, production_id AS id, valid_from AS opens, valid_to AS closes FROM production_line
    UNION ALL
    SELECT 'legacy' AS pair, id AS id, valid_from AS opens, valid_to AS closes FROM legacy_customers
), past AS (
    SELECT 'customer' AS pair, c_custkey AS id, c_valid_from AS opens, c_valid_to AS closes FROM customer_history
    UNION ALL
    SELECT 'production' AS pair, production_id AS id, valid_from AS opens, valid_to AS closes FROM production_history
    UNION ALL
    SELECT 'legacy' AS pair, id AS id, valid_from AS opens, valid_to AS closes FROM legacy_history
), declared AS (
    SELECT 'customer' AS pair, lower(column_name) AS name, column_type FROM (DESCRIBE customer_current)
    UNION ALL
    SELECT 'customer' AS pair, lower(column_name) AS name, column_type FROM (DESCRIBE customer_history)
    UNION ALL
    SELECT 'production' AS pair, lower(column_name) AS name, column_type FROM (DESCRIBE production_line)
    UNION ALL
    SELECT 'production' AS pair, lower(column_name) AS name, column_type FROM (DESCRIBE production_history)
    UNION ALL
    SELECT 'legacy' AS pair, lower(column_name) AS name, column_type FROM (DESCRIBE legacy_customers)
    UNION ALL
    SELECT 'legacy' AS pair, lower(column_name) AS name, column_type FROM (DESCRIBE legacy_history)
), unmatched AS (
    SELECT pair, name FROM declared GROUP BY pair, name, column_type HAVING count(*) = 1
), bad_keys AS (
    SELECT * FROM live QUALIFY id IS NULL OR count(*) OVER (PARTITION BY pair, id) > 1
), bad_periods AS (
    SELECT * FROM past WHERE (opens <= closes AND closes <= TIMESTAMP '2026-11-01') IS NOT TRUE
), overlapping AS (
    SELECT * FROM (FROM live UNION ALL FROM past) WHERE opens < closes
    QUALIFY lead(opens) OVER (PARTITION BY pair, id ORDER BY opens) < closes
), counts AS (
    SELECT pair, 'columns' AS rule, (SELECT count(DISTINCT name) FROM unmatched WHERE pair = pairs.pair) AS violations
    FROM pairs
    UNION ALL
    SELECT pair, 'key', (SELECT count(*) FROM bad_keys WHERE pair = pairs.pair) FROM pairs
    UNION ALL
    SELECT pair, 'period', (SELECT count(*) FROM bad_periods WHERE pair = pairs.pair) FROM pairs
    UNION ALL
    SELECT pair, 'overlap', (SELECT count(DISTINCT id) FROM overlapping WHERE pair = pairs.pair) FROM pairs
)
SELECT pair, rule, violations, violations = 0 AS passed FROM counts
