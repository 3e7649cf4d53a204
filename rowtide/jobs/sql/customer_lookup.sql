SELECT c_custkey, c_name, c_address, c_phone, c_email
FROM (FROM customer_current UNION ALL FROM customer_history)
WHERE c_valid_from <= TIMESTAMP '2026-07-01' AND c_valid_to > TIMESTAMP '2026-07-01'
