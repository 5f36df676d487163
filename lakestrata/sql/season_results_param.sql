-- Raw results of races in season 2025.
SELECT x.resultId AS result_id, x.raceId AS race_id, x.driverId AS driver_id, x.points
FROM results x JOIN races r ON x.raceId = r.raceId
WHERE r.year = 2025
