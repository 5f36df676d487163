-- Drivers who joined, left and stayed since the race before of the same season.
WITH lineups AS (
    SELECT r.raceId, r.year, list(DISTINCT s.driverId ORDER BY s.driverId) FILTER (WHERE s.driverId IS NOT NULL) AS now,
           row_number() OVER (PARTITION BY r.year ORDER BY r.date, r.round, r.raceId) AS n
    FROM races r JOIN results s ON r.raceId = s.raceId GROUP BY r.raceId, r.year, r.date, r.round)
SELECT a.raceId AS race_id, a.year AS race_year, b.raceId AS previous_race_id,
       CASE WHEN b.raceId IS NOT NULL THEN list_filter(a.now, lambda d: NOT list_contains(b.now, d)) END AS joined,
       CASE WHEN b.raceId IS NOT NULL THEN list_filter(b.now, lambda d: NOT list_contains(a.now, d)) END AS left_out,
       CASE WHEN b.raceId IS NOT NULL THEN list_filter(a.now, lambda d: list_contains(b.now, d)) END AS stayed
FROM lineups a LEFT JOIN lineups b ON a.year = b.year AND a.n = b.n + 1
