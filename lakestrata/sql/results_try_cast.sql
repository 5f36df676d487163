-- Text result fields as integers, NULL where not a number.
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       TRY_CAST(trim(positionText) AS INTEGER) AS position_num,
       TRY_CAST(trim(statusId) AS INTEGER) AS status_num,
       (time IS NULL OR time = '\N') AS time_is_missing
FROM results
