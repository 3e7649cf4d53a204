WITH versions AS (
    SELECT DISTINCT * FROM (FROM customer_current UNION ALL FROM customer_history) WHERE c_valid_from < c_valid_to
), flagged AS (
    SELECT *, (c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email, c_acctbal, c_comment, c_role) AS content,
        (max(c_valid_to) OVER (
            PARTITION BY c_custkey, content ORDER BY c_valid_from, c_valid_to
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) >= c_valid_from) IS NOT TRUE AS begins
    FROM versions
), numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY c_custkey, content ORDER BY c_valid_from, c_valid_to) AS run
    FROM flagged
), result AS (
    SELECT if(year(max(c_valid_to)) = 9999, 'current', 'history') AS side,
        c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email, c_acctbal, c_comment, c_role,
        min(c_valid_from) AS c_valid_from, max(c_valid_to) AS c_valid_to
    FROM numbered
    GROUP BY run, c_custkey,
        c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_email, c_acctbal, c_comment, c_role
)
SELECT * REPLACE (
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from,
    strftime(c_valid_to, '%Y-%m-%d %H:%M:%S') AS c_valid_to
)
FROM result
