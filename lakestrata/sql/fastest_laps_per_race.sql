-- The three fastest laps of each race, ties included.
WITH laps AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY raceId, driverId, lap
            ORDER BY file_date DESC, position DESC NULLS LAST, time DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn
        FROM lap_times) WHERE rn = 1),
ranked AS (
    SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, time,
           CAST(rank() OVER (PARTITION BY raceId ORDER BY milliseconds) AS INTEGER) AS lap_rank
    FROM laps WHERE milliseconds IS NOT NULL)
SELECT * FROM ranked WHERE lap_rank <= 3
