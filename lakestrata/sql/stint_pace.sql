-- Laps between pit stops: their number, mean and best time, and the slope of time over laps.
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds FROM lap_times WHERE lap IS NOT NULL),
stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops WHERE lap IS NOT NULL),
placed AS (
    SELECT l.*, (SELECT count(*) FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) + 1 AS stint,
           CASE WHEN l.lap <> 1 AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap = l.lap)
                THEN l.milliseconds END AS ms
    FROM laps l)
SELECT raceId AS race_id, driverId AS driver_id, stint::INTEGER AS stint, min(lap) AS first_lap, max(lap) AS last_lap, count(DISTINCT lap) AS laps,
       avg(ms) AS mean_ms, min(ms) AS best_ms,
       CASE WHEN count(DISTINCT CASE WHEN ms IS NOT NULL THEN lap END) > 1 THEN regr_slope(ms, lap) END AS fade_ms
FROM placed GROUP BY raceId, driverId, stint
