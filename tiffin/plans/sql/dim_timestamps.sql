SELECT DISTINCT
    special_mark, ts, CAST(year(ts) AS SMALLINT) AS year, CAST(month(ts) AS SMALLINT) AS month,
    CAST(day(ts) AS SMALLINT) AS day, strftime(ts, '%H:%M:%S.%f') AS time, CAST(ts AS DATE) AS date
FROM calendar_moments
WHERE year(ts) BETWEEN 2022 AND 2499
