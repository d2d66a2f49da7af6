-- The dates from one through another.
SELECT CAST(day AS DATE) AS day FROM generate_series(%1, INTERVAL 1 DAY) AS series(day)
