-- Pairs of drivers of one team: races together, who was ahead, and the points of both.
WITH entries AS (
    SELECT e.*, r.year AS race_year, r.date, r.round FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC NULLS LAST, resultId DESC NULLS LAST,
                                     points DESC NULLS LAST, positionOrder DESC NULLS LAST, constructorId DESC NULLS LAST) AS rn
        FROM results) e
    JOIN races r ON e.raceId = r.raceId WHERE rn = 1)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.positionOrder < b.positionOrder) AS a_ahead, count(*) FILTER (WHERE b.positionOrder < a.positionOrder) AS b_ahead,
       sum(a.points::DOUBLE) AS points_a, sum(b.points::DOUBLE) AS points_b
FROM entries a JOIN entries b ON a.raceId = b.raceId AND a.constructorId IS NOT DISTINCT FROM b.constructorId AND a.driverId < b.driverId
GROUP BY a.race_year, a.constructorId, a.driverId, b.driverId
