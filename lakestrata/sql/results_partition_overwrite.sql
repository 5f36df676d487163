-- Each race keeps exactly the rows of the newest drop that carried it (repeats kept).
WITH newest AS (SELECT raceId, max(file_date) AS d FROM results GROUP BY raceId)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, r.points, r.position, r.file_date
FROM results r JOIN newest n ON r.raceId = n.raceId AND r.file_date = n.d
