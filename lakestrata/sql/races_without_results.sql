-- Calendar races with no result row in any drop.
SELECT raceId AS race_id, year AS race_year, round, name, date AS race_date
FROM races r
WHERE NOT EXISTS (SELECT 1 FROM results x WHERE x.raceId = r.raceId)
