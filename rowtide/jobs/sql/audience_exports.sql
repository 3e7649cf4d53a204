WITH snapshot AS (
    SELECT * FROM (FROM customer_current UNION ALL FROM customer_history)
    WHERE c_valid_from <= TIMESTAMP '2026-07-01' AND c_valid_to > TIMESTAMP '2026-07-01'
)
SELECT c_role AS audience, c_custkey, c_name,
    CASE WHEN length(c_phone) > 7 THEN left(c_phone, 2) || 'xxx' || right(c_phone, 5)
        WHEN c_phone IS NOT NULL THEN 'xxx' END AS c_phone,
    c_role
FROM snapshot WHERE c_role <> 'db_owner' AND c_role IN (SELECT role_name FROM role_members)
UNION ALL
SELECT 'db_owner', c_custkey, c_name, c_phone, c_role
FROM snapshot WHERE 'db_owner' IN (SELECT role_name FROM role_members)
