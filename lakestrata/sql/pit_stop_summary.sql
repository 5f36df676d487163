-- Stops per race and driver, with durations read from text and checked against milliseconds.
WITH stops AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY raceId, driverId, stop
            ORDER BY file_date DESC, lap DESC NULLS LAST, time DESC NULLS LAST, duration DESC NULLS LAST,
                     milliseconds DESC NULLS LAST) AS rn
        FROM pit_stops) WHERE rn = 1),
parsed AS (
    SELECT *, CAST(round(CASE
        WHEN len(string_split(duration, ':')) = 1 THEN TRY_CAST(trim(duration) AS DECIMAL(20, 6)) * 1000
        WHEN len(string_split(duration, ':')) = 2 THEN
            TRY_CAST(trim(string_split(duration, ':')[1]) AS DECIMAL(20, 6)) * 60000
            + TRY_CAST(trim(string_split(duration, ':')[2]) AS DECIMAL(20, 6)) * 1000
        END, 0) AS BIGINT) AS ms
    FROM stops)
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, max(milliseconds) AS longest_ms,
       CAST(sum(ms) AS BIGINT) AS parsed_total_ms,
       count(*) FILTER (WHERE ms IS NULL OR ms <> milliseconds) AS mismatches
FROM parsed GROUP BY raceId, driverId
