WITH stored AS (
    SELECT 'current' AS side, * FROM customer_current
    UNION ALL
    SELECT 'history', * FROM customer_history
), checked AS (
    SELECT 'name_20' AS proposal, side, length(rtrim(c_name, ' ')) > 20 AS misfit FROM stored
    UNION ALL
    SELECT 'name_25', side, length(rtrim(c_name, ' ')) > 25 FROM stored
    UNION ALL
    SELECT 'address_40', side, length(rtrim(c_address, ' ')) > 40 FROM stored
    UNION ALL
    SELECT 'name_not_null', side, c_name IS NULL FROM stored
    UNION ALL
    SELECT 'nation_smallint', side, c_nationkey NOT BETWEEN -32768 AND 32767 FROM stored
    UNION ALL
    SELECT 'balance_7_2', side, abs(c_acctbal) >= 100000 OR c_acctbal <> trunc(c_acctbal, 2) FROM stored
)
SELECT proposal,
    count(*) FILTER (misfit AND side = 'current') AS current_misfits,
    count(*) FILTER (misfit AND side = 'history') AS history_misfits,
    count(*) FILTER (misfit) = 0 AS allowed
FROM unnest(['name_20', 'name_25', 'address_40', 'name_not_null', 'nation_smallint', 'balance_7_2'])
    AS proposals (proposal)
LEFT JOIN checked USING (proposal) GROUP BY 1
