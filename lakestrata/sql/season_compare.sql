-- Each driver's points in seasons 2024 and 2025 over current results.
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
SELECT c.driverId AS driver_id,
       sum(CASE WHEN r.year = 2024 THEN c.points::DOUBLE END) AS points_a,
       sum(CASE WHEN r.year = 2025 THEN c.points::DOUBLE END) AS points_b,
       sum(CASE WHEN r.year = 2025 THEN c.points::DOUBLE END) - sum(CASE WHEN r.year = 2024 THEN c.points::DOUBLE END) AS diff
FROM cur c JOIN races r ON c.raceId = r.raceId
WHERE r.year IN (2024, 2025)
GROUP BY c.driverId
