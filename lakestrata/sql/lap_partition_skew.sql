-- Partitions that lap times would have by each candidate column.
WITH laps AS (SELECT l.raceId, driverId, lap, file_date, r.year FROM lap_times l LEFT JOIN races r ON l.raceId = r.raceId),
sizes AS (
    SELECT 'raceId' AS candidate, raceId::BIGINT AS ordinal, raceId::VARCHAR AS value, count(*) AS n FROM laps GROUP BY raceId
    UNION ALL SELECT 'driverId', driverId, driverId::VARCHAR, count(*) FROM laps GROUP BY driverId
    UNION ALL SELECT 'lap', lap, lap::VARCHAR, count(*) FROM laps GROUP BY lap
    UNION ALL SELECT 'file_date', epoch(file_date)::BIGINT, strftime(file_date, '%Y-%m-%d'), count(*) FROM laps GROUP BY file_date
    UNION ALL SELECT 'season', year, year::VARCHAR, count(*) FROM laps GROUP BY year)
SELECT candidate, count(*) OVER c AS partitions, n AS largest_rows, value AS largest_value, n / avg(n) OVER c AS skew
FROM sizes WINDOW c AS (PARTITION BY candidate)
QUALIFY row_number() OVER (PARTITION BY candidate ORDER BY n DESC, ordinal NULLS FIRST) = 1
