-- Processed results: one row per race and driver within each drop (the least row), then the
-- newest drop per (result, race).
WITH per_drop AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, raceId, driverId
            ORDER BY resultId NULLS FIRST, constructorId NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
                     position NULLS FIRST, number NULLS FIRST, grid NULLS FIRST, positionText NULLS FIRST,
                     laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
                     rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST) AS rn
        FROM results) WHERE rn = 1),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC, driverId DESC NULLS LAST) AS rn
        FROM per_drop) WHERE rn = 1)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
       time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, 'feed' AS data_source, file_date, TIMESTAMP '2026-12-01 00:00:00' AS ingestion_date
FROM cur
