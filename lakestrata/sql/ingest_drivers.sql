-- Processed drivers: nested name joined into one full name (NULL if either part is NULL).
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
       name.forename || ' ' || name.surname AS name, dob, nationality,
       'feed' AS data_source, (SELECT max(file_date) FROM (SELECT file_date FROM results UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM qualifying)) AS file_date, TIMESTAMP '2026-12-01 00:00:00' AS ingestion_date
FROM drivers
