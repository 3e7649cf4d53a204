WITH facts AS (
    SELECT *, row_number() OVER () AS fact FROM production_history
), result AS (
    SELECT production_id, production_status_id, production_employee_id, valid_from,
        c_name, c_mktsegment, c_acctbal, c_valid_from
    FROM facts
    LEFT JOIN (FROM customer_current UNION ALL FROM customer_history)
        ON c_custkey = production_employee_id AND c_valid_from <= valid_from AND valid_from < c_valid_to
    QUALIFY row_number() OVER (
        PARTITION BY fact ORDER BY c_valid_from DESC, c_valid_to DESC, c_name DESC, c_mktsegment DESC, c_acctbal DESC
    ) = 1
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(c_valid_from, '%Y-%m-%d %H:%M:%S') AS c_valid_from
)
FROM result
