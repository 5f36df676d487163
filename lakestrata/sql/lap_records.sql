-- Races whose fastest lap beat every earlier lap at their circuit.
WITH laps AS (SELECT l.raceId, l.driverId, l.lap, l.milliseconds, r.circuitId, r.date, r.round FROM lap_times l JOIN races r ON l.raceId = r.raceId),
best AS (SELECT * FROM laps QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY milliseconds, lap, driverId) = 1),
records AS (
    SELECT b.*, (SELECT min(e.milliseconds) FROM best e WHERE e.circuitId = b.circuitId AND (e.date, e.round, e.raceId) < (b.date, b.round, b.raceId)) AS previous_ms
    FROM best b)
SELECT circuitId AS circuit_id, raceId AS race_id, date AS race_date, driverId AS driver_id, lap, milliseconds, previous_ms,
       lead(date) OVER (PARTITION BY circuitId ORDER BY date, round, raceId) AS broken_on
FROM records WHERE previous_ms IS NULL OR milliseconds < previous_ms
