-- One row per entrant, team and points, with the greatest figures of all the entrant's rows.
SELECT DISTINCT raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, (points + 0)::FLOAT AS points,
       max(grid) OVER w AS grid, max(laps) OVER w AS laps, max(milliseconds) OVER w AS milliseconds, max(fastestLapSpeed) OVER w AS fastest_lap_speed
FROM results WINDOW w AS (PARTITION BY raceId, driverId)
