-- Place on the previous and next lap present, and places gained.
WITH laps AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY raceId, driverId, lap
            ORDER BY file_date DESC, position DESC NULLS LAST, time DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn
        FROM lap_times) WHERE rn = 1)
SELECT raceId AS race_id, driverId AS driver_id, lap, position,
       lag(position) OVER w AS prev_position, lead(position) OVER w AS next_position,
       lag(position) OVER w - position AS gained
FROM laps
WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
