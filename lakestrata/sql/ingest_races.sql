-- Processed races: date and clock time read together; NULL when the time is absent or invalid.
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp,
       'feed' AS data_source, (SELECT max(file_date) FROM (SELECT file_date FROM results UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM qualifying)) AS file_date, TIMESTAMP '2026-12-01 00:00:00' AS ingestion_date
FROM races
