WITH adopted AS (
    SELECT * REPLACE (try_cast(s_acctbal::VARCHAR AS DECIMAL(19, 4)) AS s_acctbal),
        TIMESTAMP '2024-01-01' AS s_starttime, TIMESTAMP '9999-12-31 23:59:59' AS s_endtime
    FROM supplier
), credited AS (
    SELECT * FROM adopted WHERE (s_acctbal < 5000) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE ((s_acctbal + 100)::DECIMAL(19, 4) AS s_acctbal, TIMESTAMP '2026-11-01 06:00:00' AS s_starttime)
    FROM adopted WHERE s_acctbal < 5000
), result AS (
    SELECT 'current' AS side, * FROM credited WHERE (s_acctbal < 2000) IS NOT TRUE
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 06:00:00' AS s_endtime)
    FROM adopted WHERE s_acctbal < 5000
    UNION ALL
    SELECT 'history', * REPLACE (TIMESTAMP '2026-11-01 07:00:00' AS s_endtime)
    FROM credited WHERE s_acctbal < 2000
)
SELECT * REPLACE (
    strftime(s_starttime, '%Y-%m-%d %H:%M:%S') AS s_starttime,
    strftime(s_endtime, '%Y-%m-%d %H:%M:%S') AS s_endtime
)
FROM result
