-- What the newest drop of results merges into each stored presentation table.
WITH per_drop AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, raceId, driverId
            ORDER BY resultId NULLS FIRST, constructorId NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
                     position NULLS FIRST, number NULLS FIRST, grid NULLS FIRST, positionText NULLS FIRST,
                     laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
                     rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST) AS rn
        FROM results) WHERE rn = 1),
offered AS (
    SELECT p.*, r.year AS race_year, p.file_date = (SELECT max(file_date) FROM results) AS newest
    FROM per_drop p
    JOIN races r ON p.raceId = r.raceId
    JOIN circuits c ON r.circuitId = c.circuitId
    JOIN drivers d ON p.driverId = d.driverId
    JOIN constructors k ON p.constructorId = k.constructorId),
scored AS (
    SELECT p.*, p.file_date = (SELECT max(file_date) FROM results) AS newest
    FROM per_drop p
    JOIN races r ON p.raceId = r.raceId
    JOIN drivers d ON p.driverId = d.driverId
    JOIN constructors k ON p.constructorId = k.constructorId
    WHERE p.position <= 10),
touched AS (SELECT DISTINCT race_year FROM offered WHERE newest),
state AS (  -- the race results before and after the newest drop
    SELECT 'after' AS moment, race_year, raceId, driverId, arg_max(constructorId, file_date) AS constructorId
    FROM offered GROUP BY race_year, raceId, driverId
    UNION ALL
    SELECT 'before', race_year, raceId, driverId, arg_max(constructorId, file_date)
    FROM offered WHERE NOT newest GROUP BY race_year, raceId, driverId),
keys AS (  -- all keys of each table before and after, and those merged
    SELECT 'race_results' AS table_name, bool_or(newest) AS merged, bool_or(NOT newest) AS known, true AS kept FROM offered GROUP BY raceId, driverId
    UNION ALL
    SELECT 'driver_standings', any_value(race_year IN (FROM touched)), bool_or(moment = 'before'), bool_or(moment = 'after') FROM state GROUP BY race_year, driverId
    UNION ALL
    SELECT 'constructor_standings', any_value(race_year IN (FROM touched)), bool_or(moment = 'before'), bool_or(moment = 'after') FROM state GROUP BY race_year, constructorId
    UNION ALL
    SELECT 'calculated_race_results', bool_or(newest), bool_or(NOT newest), true FROM scored GROUP BY raceId, driverId)
SELECT table_name, count(*) FILTER (WHERE merged) AS rows_merged, count(*) FILTER (WHERE merged AND NOT known) AS rows_inserted,
       count(*) FILTER (WHERE merged AND known) AS rows_updated, count(*) AS row_count
FROM keys WHERE kept GROUP BY table_name
