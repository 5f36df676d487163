-- Season standings per team (all its drivers) over the presentation race results.
WITH per_drop AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, raceId, driverId
            ORDER BY resultId NULLS FIRST, constructorId NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
                     position NULLS FIRST, number NULLS FIRST, grid NULLS FIRST, positionText NULLS FIRST,
                     laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
                     rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST) AS rn
        FROM results) WHERE rn = 1),
joined AS (
    SELECT p.raceId AS race_id, r.year AS race_year, r.name AS race_name,
           try_strptime(strftime(r.date, '%Y-%m-%d') || ' ' || r.time, '%Y-%m-%d %H:%M:%S') AS race_date,
           c.location AS circuit_location, p.driverId AS driver_id,
           d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
           d.nationality AS driver_nationality, p.constructorId AS constructor_id, k.name AS team,
           p.grid, p.fastestLap AS fastest_lap, p.time AS race_time, p.points, p.position, p.file_date
    FROM per_drop p
    JOIN races r ON p.raceId = r.raceId
    JOIN circuits c ON r.circuitId = c.circuitId
    JOIN drivers d ON p.driverId = d.driverId
    JOIN constructors k ON p.constructorId = k.constructorId),
race_results AS (
    SELECT * EXCLUDE (rn), TIMESTAMP '2026-12-01 00:00:00' AS created_date FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) AS rn FROM joined)
    WHERE rn = 1),
g AS (
    SELECT race_year, constructor_id, max(team) AS team,
           sum(points::DOUBLE) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
    FROM race_results GROUP BY race_year, constructor_id)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM g
