-- Processed lap_times: exact repeats once, then the newest drop per key.
WITH d AS (SELECT DISTINCT * FROM lap_times),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn FROM d) WHERE rn = 1)
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, 'feed' AS data_source, file_date, TIMESTAMP '2026-12-01 00:00:00' AS ingestion_date
FROM latest
