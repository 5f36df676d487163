-- The first race of a season after which the leader is out of reach.
WITH entries AS (
    SELECT raceId, driverId, points::DOUBLE AS points FROM results
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC NULLS LAST, resultId DESC NULLS LAST,
                               points DESC NULLS LAST, positionOrder DESC NULLS LAST, constructorId DESC NULLS LAST) = 1),
calendar AS (
    SELECT raceId, year, row_number() OVER (PARTITION BY year ORDER BY date, round, raceId) AS nth, count(*) OVER (PARTITION BY year) AS held
    FROM races),
raced AS (SELECT DISTINCT c.* FROM calendar c JOIN entries e ON c.raceId = e.raceId),
season_drivers AS (SELECT DISTINCT c.year, e.driverId FROM entries e JOIN calendar c ON c.raceId = e.raceId),
totals AS (
    SELECT r.year, r.raceId, r.nth, r.held - r.nth AS races_left, d.driverId, coalesce(sum(e.points), 0) AS total
    FROM raced r JOIN season_drivers d ON r.year = d.year
    LEFT JOIN (SELECT e.*, c.year, c.nth FROM entries e JOIN calendar c ON e.raceId = c.raceId) e
           ON e.year = r.year AND e.driverId = d.driverId AND e.nth <= r.nth
    GROUP BY ALL),
leads AS (
    SELECT *, total - coalesce(lead(total) OVER (PARTITION BY raceId ORDER BY total DESC, driverId DESC), 0) AS ahead,
           row_number() OVER (PARTITION BY raceId ORDER BY total DESC, driverId DESC) AS place
    FROM totals),
decided AS (
    SELECT * FROM leads WHERE place = 1 AND ahead > races_left * CASE WHEN year < 2010 THEN 10 ELSE 25 END
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY nth) = 1)
SELECT s.year AS race_year, d.driverId AS driver_id, d.raceId AS race_id, d.races_left, d.ahead AS lead
FROM (SELECT DISTINCT year FROM raced) s LEFT JOIN decided d ON s.year = d.year
