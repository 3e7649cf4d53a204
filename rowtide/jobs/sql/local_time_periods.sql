WITH summers AS (
    -- Summer time runs from the last Sunday of March to that of October, 01:00 UTC.
    SELECT year,
        make_date(year, 3, 31) - dayofweek(make_date(year, 3, 31))::INT + INTERVAL 1 HOUR AS opens,
        make_date(year, 10, 31) - dayofweek(make_date(year, 10, 31))::INT + INTERVAL 1 HOUR AS closes
    FROM range(1996, 2100) AS years (year)
), versions AS (
    SELECT * FROM (FROM customer_current UNION ALL FROM customer_history) WHERE c_valid_from < c_valid_to
), result AS (
    SELECT c_custkey, c_valid_from AS utc_from, c_valid_to AS utc_to,
        CASE
            WHEN c_valid_from = TIMESTAMP '9999-12-31 23:59:59' THEN c_valid_from
            WHEN EXISTS (FROM summers WHERE year = year(c_valid_from)
            AND c_valid_from >= opens AND c_valid_from < closes)
            THEN c_valid_from + INTERVAL 2 HOUR ELSE c_valid_from + INTERVAL 1 HOUR END AS local_from,
        CASE
            WHEN c_valid_to = TIMESTAMP '9999-12-31 23:59:59' THEN c_valid_to
            WHEN EXISTS (FROM summers WHERE year = year(c_valid_to)
            AND c_valid_to >= opens AND c_valid_to < closes)
            THEN c_valid_to + INTERVAL 2 HOUR ELSE c_valid_to + INTERVAL 1 HOUR END AS local_to
    FROM versions
)
SELECT * REPLACE (
    strftime(utc_from, '%Y-%m-%d %H:%M:%S') AS utc_from,
    strftime(utc_to, '%Y-%m-%d %H:%M:%S') AS utc_to,
    strftime(local_from, '%Y-%m-%d %H:%M:%S') AS local_from,
    strftime(local_to, '%Y-%m-%d %H:%M:%S') AS local_to
)
FROM result
