-- Race times after each lap up to a driver's first missing lap, with places and gaps.
WITH once AS (
    SELECT raceId, driverId, lap, milliseconds FROM lap_times
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC NULLS LAST, milliseconds DESC NULLS LAST) = 1),
driven AS (
    SELECT a.raceId, a.driverId, a.lap, sum(b.milliseconds)::BIGINT AS total_ms
    FROM once a JOIN once b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap BETWEEN 1 AND a.lap
    GROUP BY a.raceId, a.driverId, a.lap HAVING count(*) = a.lap),
field AS (SELECT raceId, lap, list(total_ms) AS totals FROM driven GROUP BY raceId, lap)
SELECT d.raceId AS race_id, driverId AS driver_id, d.lap, total_ms, 1 + len(list_filter(totals, lambda x: x < total_ms)) AS place,
       total_ms - list_min(totals) AS gap_to_leader_ms, total_ms - list_max(list_filter(totals, lambda x: x < total_ms)) AS gap_ahead_ms
FROM driven d JOIN field f ON d.raceId = f.raceId AND d.lap = f.lap
