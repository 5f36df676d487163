-- Runs of a driver's races for one team: two places in the career count off against those in the team.
WITH entries AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC NULLS LAST, resultId DESC NULLS LAST,
                               points DESC NULLS LAST, positionOrder DESC NULLS LAST, constructorId DESC NULLS LAST) = 1),
placed AS (
    SELECT e.*, r.date,
           row_number() OVER (PARTITION BY driverId ORDER BY r.date, r.round, e.raceId)
           - row_number() OVER (PARTITION BY driverId, constructorId ORDER BY r.date, r.round, e.raceId) AS spell,
           row_number() OVER (PARTITION BY driverId ORDER BY r.date, r.round, e.raceId) AS nth,
           min(positionOrder) OVER (PARTITION BY driverId) AS career_best
    FROM entries e JOIN races r ON e.raceId = r.raceId)
SELECT driverId AS driver_id, arg_min(raceId, nth) AS first_race_id, constructorId AS constructor_id, min(date) AS first_date, max(date) AS last_date,
       count(*) AS races, sum(points::DOUBLE) AS points, min(positionOrder) AS best_finish, any_value(career_best) AS career_best
FROM placed GROUP BY driverId, constructorId, spell
