-- Per team, counts of first, second and third places; NULL where never reached.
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
podium AS (
    SELECT constructorId AS constructor_id,
           nullif(count(*) FILTER (WHERE position = 1), 0) AS p1,
           nullif(count(*) FILTER (WHERE position = 2), 0) AS p2,
           nullif(count(*) FILTER (WHERE position = 3), 0) AS p3
    FROM cur GROUP BY constructorId)
SELECT * FROM podium
