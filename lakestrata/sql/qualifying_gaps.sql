-- Best qualifying lap per entrant (fastest readable q1-q3) and its gap to the race's pole.
WITH q AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) AS rn
        FROM (SELECT DISTINCT * FROM qualifying)) WHERE rn = 1),
t AS (
    SELECT raceId AS race_id, driverId AS driver_id, position,
           least(
             CAST(round(TRY_CAST(trim(string_split(q1, ':')[1]) AS DECIMAL(20, 6)) * 60000 + TRY_CAST(trim(string_split(q1, ':')[2]) AS DECIMAL(20, 6)) * 1000, 0) AS BIGINT),
             CAST(round(TRY_CAST(trim(string_split(q2, ':')[1]) AS DECIMAL(20, 6)) * 60000 + TRY_CAST(trim(string_split(q2, ':')[2]) AS DECIMAL(20, 6)) * 1000, 0) AS BIGINT),
             CAST(round(TRY_CAST(trim(string_split(q3, ':')[1]) AS DECIMAL(20, 6)) * 60000 + TRY_CAST(trim(string_split(q3, ':')[2]) AS DECIMAL(20, 6)) * 1000, 0) AS BIGINT)
           ) AS best_ms
    FROM q)
SELECT race_id, driver_id, position, best_ms, min(best_ms) OVER (PARTITION BY race_id) AS pole_ms,
       best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms
FROM t
