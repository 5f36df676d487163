-- One successful step per entity of the newest drop, with the raw rows it read.
WITH p AS (SELECT (SELECT max(file_date) FROM (SELECT file_date FROM results UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM pit_stops UNION SELECT file_date FROM qualifying)) AS d)
SELECT 'circuits' AS entity, (SELECT d FROM p) AS file_date, (SELECT count(*) FROM circuits) AS rows_read, 'Success' AS status
UNION ALL SELECT 'races', (SELECT d FROM p), (SELECT count(*) FROM races), 'Success'
UNION ALL SELECT 'constructors', (SELECT d FROM p), (SELECT count(*) FROM constructors), 'Success'
UNION ALL SELECT 'drivers', (SELECT d FROM p), (SELECT count(*) FROM drivers), 'Success'
UNION ALL SELECT 'results', (SELECT d FROM p), (SELECT count(*) FROM results WHERE file_date = (SELECT d FROM p)), 'Success'
UNION ALL SELECT 'pit_stops', (SELECT d FROM p), (SELECT count(*) FROM pit_stops WHERE file_date = (SELECT d FROM p)), 'Success'
UNION ALL SELECT 'lap_times', (SELECT d FROM p), (SELECT count(*) FROM lap_times WHERE file_date = (SELECT d FROM p)), 'Success'
UNION ALL SELECT 'qualifying', (SELECT d FROM p), (SELECT count(*) FROM qualifying WHERE file_date = (SELECT d FROM p)), 'Success'
