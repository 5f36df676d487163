-- Every lap row with its race's season (NULL when the race is unknown).
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.position, l.time, l.milliseconds, r.year AS race_year
FROM lap_times l LEFT JOIN races r ON l.raceId = r.raceId
