SELECT o_orderkey AS production_id, o_orderdate::DATE AS production_date, o_custkey % 350 AS production_station_id,
    o_custkey AS production_employee_id, 0 AS production_status_id,
    '2025-10-05 00:00:00' AS valid_from, '9999-12-31 23:59:59' AS valid_to
FROM orders
