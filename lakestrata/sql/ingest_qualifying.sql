-- Processed qualifying: exact repeats once, then the newest drop per key.
WITH d AS (SELECT DISTINCT * FROM qualifying),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) AS rn FROM d) WHERE rn = 1)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, position, q1, q2, q3, 'feed' AS data_source, file_date, TIMESTAMP '2026-12-01 00:00:00' AS ingestion_date
FROM latest
