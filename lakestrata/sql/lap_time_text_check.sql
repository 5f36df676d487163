-- Per race: rows, unreadable lap-time texts, and texts disagreeing with milliseconds.
WITH p AS (
    SELECT raceId, milliseconds, CAST(round(
        TRY_CAST(trim(string_split(time, ':')[1]) AS DECIMAL(20, 6)) * 60000
        + TRY_CAST(trim(string_split(time, ':')[2]) AS DECIMAL(20, 6)) * 1000, 0) AS BIGINT) AS parsed_ms
    FROM lap_times)
SELECT raceId AS race_id, count(*) AS rows, count(*) FILTER (WHERE parsed_ms IS NULL) AS unparsable,
       count(*) FILTER (WHERE parsed_ms <> milliseconds) AS mismatched
FROM p GROUP BY raceId
