-- NULL count of every raw results column, with the table's row count.
SELECT 'resultId' AS column_name, count(*) FILTER (WHERE resultId IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'raceId' AS column_name, count(*) FILTER (WHERE raceId IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'driverId' AS column_name, count(*) FILTER (WHERE driverId IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'constructorId' AS column_name, count(*) FILTER (WHERE constructorId IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'number' AS column_name, count(*) FILTER (WHERE number IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'grid' AS column_name, count(*) FILTER (WHERE grid IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'position' AS column_name, count(*) FILTER (WHERE position IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'positionText' AS column_name, count(*) FILTER (WHERE positionText IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'positionOrder' AS column_name, count(*) FILTER (WHERE positionOrder IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'points' AS column_name, count(*) FILTER (WHERE points IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'laps' AS column_name, count(*) FILTER (WHERE laps IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'time' AS column_name, count(*) FILTER (WHERE time IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'milliseconds' AS column_name, count(*) FILTER (WHERE milliseconds IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'fastestLap' AS column_name, count(*) FILTER (WHERE fastestLap IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'rank' AS column_name, count(*) FILTER (WHERE rank IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'fastestLapTime' AS column_name, count(*) FILTER (WHERE fastestLapTime IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'fastestLapSpeed' AS column_name, count(*) FILTER (WHERE fastestLapSpeed IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'statusId' AS column_name, count(*) FILTER (WHERE statusId IS NULL) AS null_count, count(*) AS rows FROM results
UNION ALL
SELECT 'file_date' AS column_name, count(*) FILTER (WHERE file_date IS NULL) AS null_count, count(*) AS rows FROM results
