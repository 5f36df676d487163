-- Per race and team: drivers who stopped, stops, first stop lap and mean laps between a driver's stops.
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
        FROM per_drop) WHERE rn = 1),
team AS (SELECT raceId, driverId, min(constructorId) AS constructor_id FROM cur GROUP BY raceId, driverId),
stops AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY raceId, driverId, stop
            ORDER BY file_date DESC, lap DESC NULLS LAST, time DESC NULLS LAST, duration DESC NULLS LAST,
                     milliseconds DESC NULLS LAST) AS rn
        FROM pit_stops) WHERE rn = 1),
gaps AS (
    SELECT raceId, driverId, lap, lap - lag(lap) OVER (PARTITION BY raceId, driverId ORDER BY lap, stop) AS gap FROM stops)
SELECT g.raceId AS race_id, t.constructor_id, count(DISTINCT g.driverId) AS drivers, count(*) AS stops,
       min(g.lap) AS first_stop_lap, avg(g.gap) AS mean_gap_laps
FROM gaps g JOIN team t ON g.raceId = t.raceId AND g.driverId = t.driverId
GROUP BY g.raceId, t.constructor_id
