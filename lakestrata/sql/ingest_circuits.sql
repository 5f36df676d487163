-- Processed circuits: renamed, url dropped, stamped with the newest drop and the run time.
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude,
       'feed' AS data_source, (SELECT max(file_date) FROM (SELECT file_date FROM results UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM qualifying)) AS file_date, TIMESTAMP '2026-12-01 00:00:00' AS ingestion_date
FROM circuits
