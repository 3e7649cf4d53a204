WITH summers AS (
    -- Summer time runs from the last Sunday of March to that of October, 03:00 on the local clock.
    SELECT year,
        make_date(year, 3, 31) - dayofweek(make_date(year, 3, 31))::INT + INTERVAL 3 HOUR AS opens,
        make_date(year, 10, 31) - dayofweek(make_date(year, 10, 31))::INT + INTERVAL 3 HOUR AS closes
    FROM range(1996, 2100) AS years (year)
), versions AS (
    SELECT * FROM (FROM production_line UNION ALL FROM production_history) WHERE valid_from < valid_to
)
SELECT production_id, production_status_id,
    strftime(valid_from, '%Y-%m-%d %H:%M:%S') || CASE
        WHEN EXISTS (FROM summers WHERE year = year(valid_from) AND valid_from >= opens AND valid_from < closes)
        THEN ' +02:00' ELSE ' +01:00' END AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S') || CASE
        WHEN EXISTS (FROM summers WHERE year = year(valid_to) AND valid_to >= opens AND valid_to < closes)
        THEN ' +02:00' ELSE ' +01:00' END AS valid_to
FROM versions
