-- Row count of every processed table right after each drop.
WITH drops AS (SELECT file_date FROM results UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM pit_stops UNION SELECT file_date FROM qualifying),
per_drop AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, raceId, driverId
            ORDER BY resultId NULLS FIRST, constructorId NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
                     position NULLS FIRST, number NULLS FIRST, grid NULLS FIRST, positionText NULLS FIRST,
                     laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
                     rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST) AS rn
        FROM results) WHERE rn = 1),
results_first AS (SELECT resultId, raceId, min(file_date) AS f FROM per_drop GROUP BY resultId, raceId),
laps_first AS (SELECT raceId, driverId, lap, min(file_date) AS f FROM lap_times GROUP BY raceId, driverId, lap),
stops_first AS (SELECT raceId, driverId, stop, min(file_date) AS f FROM pit_stops GROUP BY raceId, driverId, stop),
quali_first AS (SELECT qualifyId, raceId, min(file_date) AS f FROM qualifying GROUP BY qualifyId, raceId)
SELECT 'circuits' AS table_name, file_date, (SELECT count(*) FROM circuits) AS row_count FROM drops
UNION ALL SELECT 'races', file_date, (SELECT count(*) FROM races) FROM drops
UNION ALL SELECT 'constructors', file_date, (SELECT count(*) FROM constructors) FROM drops
UNION ALL SELECT 'drivers', file_date, (SELECT count(*) FROM drivers) FROM drops
UNION ALL SELECT 'results', d.file_date, (SELECT count(*) FROM results_first WHERE f <= d.file_date) FROM drops d
UNION ALL SELECT 'pit_stops', d.file_date, (SELECT count(*) FROM stops_first WHERE f <= d.file_date) FROM drops d
UNION ALL SELECT 'lap_times', d.file_date, (SELECT count(*) FROM laps_first WHERE f <= d.file_date) FROM drops d
UNION ALL SELECT 'qualifying', d.file_date, (SELECT count(*) FROM quali_first WHERE f <= d.file_date) FROM drops d
