-- Top-ten finishes scored 11 - position; newest drop per driver and race.
WITH per_drop AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, raceId, driverId
            ORDER BY resultId NULLS FIRST, constructorId NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
                     position NULLS FIRST, number NULLS FIRST, grid NULLS FIRST, positionText NULLS FIRST,
                     laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
                     rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST) AS rn
        FROM results) WHERE rn = 1),
scored AS (
    SELECT r.year AS race_year, k.name AS team_name, p.driverId AS driver_id,
           d.name.forename || ' ' || d.name.surname AS driver_name, p.raceId AS race_id,
           p.position, p.points, p.file_date
    FROM per_drop p
    JOIN drivers d ON p.driverId = d.driverId
    JOIN constructors k ON p.constructorId = k.constructorId
    JOIN races r ON p.raceId = r.raceId
    WHERE p.position <= 10),
calc AS (
    SELECT arg_min(race_year, file_date) AS race_year, arg_min(team_name, file_date) AS team_name, driver_id,
           arg_min(driver_name, file_date) AS driver_name, race_id, arg_max(position, file_date) AS position,
           arg_max(points, file_date) AS points, CAST(11 - arg_max(position, file_date) AS INTEGER) AS calculated_points,
           TIMESTAMP '2026-12-01 00:00:00' AS created_date, CASE WHEN count(*) > 1 THEN TIMESTAMP '2026-12-01 00:00:00' END AS updated_date
    FROM scored GROUP BY driver_id, race_id)
SELECT * FROM calc
