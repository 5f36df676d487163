-- Average and total points per result row for each team, ranked by average.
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
g AS (
    SELECT c.constructorId AS constructor_id, k.name AS team, count(*) AS entries,
           sum(c.points::DOUBLE) AS total_points, avg(c.points::DOUBLE) AS avg_points
    FROM cur c JOIN constructors k ON c.constructorId = k.constructorId
    GROUP BY c.constructorId, k.name)
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC NULLS LAST) AS INTEGER) AS value_rank FROM g
