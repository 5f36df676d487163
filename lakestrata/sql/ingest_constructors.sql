-- Processed constructors: renamed, url dropped, stamped.
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       'feed' AS data_source, (SELECT max(file_date) FROM (SELECT file_date FROM results UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM qualifying)) AS file_date, TIMESTAMP '2026-12-01 00:00:00' AS ingestion_date
FROM constructors
