-- Rows of each link that a join would drop, and parents that nothing refers to.
SELECT 'results' AS child, 'raceId' AS child_key, 'races' AS parent, (SELECT count(*) FROM results) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT raceId) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT raceId FROM races) p ANTI JOIN results c ON c.raceId = p.raceId) AS unused_parents
FROM results c ANTI JOIN races p ON c.raceId = p.raceId
UNION ALL
SELECT 'lap_times' AS child, 'raceId' AS child_key, 'races' AS parent, (SELECT count(*) FROM lap_times) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT raceId) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT raceId FROM races) p ANTI JOIN lap_times c ON c.raceId = p.raceId) AS unused_parents
FROM lap_times c ANTI JOIN races p ON c.raceId = p.raceId
UNION ALL
SELECT 'pit_stops' AS child, 'raceId' AS child_key, 'races' AS parent, (SELECT count(*) FROM pit_stops) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT raceId) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT raceId FROM races) p ANTI JOIN pit_stops c ON c.raceId = p.raceId) AS unused_parents
FROM pit_stops c ANTI JOIN races p ON c.raceId = p.raceId
UNION ALL
SELECT 'qualifying' AS child, 'raceId' AS child_key, 'races' AS parent, (SELECT count(*) FROM qualifying) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT raceId) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT raceId FROM races) p ANTI JOIN qualifying c ON c.raceId = p.raceId) AS unused_parents
FROM qualifying c ANTI JOIN races p ON c.raceId = p.raceId
UNION ALL
SELECT 'results' AS child, 'driverId' AS child_key, 'drivers' AS parent, (SELECT count(*) FROM results) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT driverId) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT driverId FROM drivers) p ANTI JOIN results c ON c.driverId = p.driverId) AS unused_parents
FROM results c ANTI JOIN drivers p ON c.driverId = p.driverId
UNION ALL
SELECT 'lap_times' AS child, 'driverId' AS child_key, 'drivers' AS parent, (SELECT count(*) FROM lap_times) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT driverId) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT driverId FROM drivers) p ANTI JOIN lap_times c ON c.driverId = p.driverId) AS unused_parents
FROM lap_times c ANTI JOIN drivers p ON c.driverId = p.driverId
UNION ALL
SELECT 'pit_stops' AS child, 'driverId' AS child_key, 'drivers' AS parent, (SELECT count(*) FROM pit_stops) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT driverId) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT driverId FROM drivers) p ANTI JOIN pit_stops c ON c.driverId = p.driverId) AS unused_parents
FROM pit_stops c ANTI JOIN drivers p ON c.driverId = p.driverId
UNION ALL
SELECT 'qualifying' AS child, 'driverId' AS child_key, 'drivers' AS parent, (SELECT count(*) FROM qualifying) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT driverId) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT driverId FROM drivers) p ANTI JOIN qualifying c ON c.driverId = p.driverId) AS unused_parents
FROM qualifying c ANTI JOIN drivers p ON c.driverId = p.driverId
UNION ALL
SELECT 'results' AS child, 'constructorId' AS child_key, 'constructors' AS parent, (SELECT count(*) FROM results) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT constructorId) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT constructorId FROM constructors) p ANTI JOIN results c ON c.constructorId = p.constructorId) AS unused_parents
FROM results c ANTI JOIN constructors p ON c.constructorId = p.constructorId
UNION ALL
SELECT 'qualifying' AS child, 'constructorId' AS child_key, 'constructors' AS parent, (SELECT count(*) FROM qualifying) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT constructorId) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT constructorId FROM constructors) p ANTI JOIN qualifying c ON c.constructorId = p.constructorId) AS unused_parents
FROM qualifying c ANTI JOIN constructors p ON c.constructorId = p.constructorId
UNION ALL
SELECT 'races' AS child, 'circuitId' AS child_key, 'circuits' AS parent, (SELECT count(*) FROM races) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT circuitId) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT circuitId FROM circuits) p ANTI JOIN races c ON c.circuitId = p.circuitId) AS unused_parents
FROM races c ANTI JOIN circuits p ON c.circuitId = p.circuitId
UNION ALL
SELECT 'lap_times' AS child, 'raceId,driverId' AS child_key, 'results' AS parent, (SELECT count(*) FROM lap_times) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT (raceId, driverId)) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM results) p ANTI JOIN lap_times c ON c.raceId = p.raceId AND c.driverId = p.driverId) AS unused_parents
FROM lap_times c ANTI JOIN results p ON c.raceId = p.raceId AND c.driverId = p.driverId
UNION ALL
SELECT 'pit_stops' AS child, 'raceId,driverId' AS child_key, 'results' AS parent, (SELECT count(*) FROM pit_stops) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT (raceId, driverId)) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM results) p ANTI JOIN pit_stops c ON c.raceId = p.raceId AND c.driverId = p.driverId) AS unused_parents
FROM pit_stops c ANTI JOIN results p ON c.raceId = p.raceId AND c.driverId = p.driverId
UNION ALL
SELECT 'qualifying' AS child, 'raceId,driverId' AS child_key, 'results' AS parent, (SELECT count(*) FROM qualifying) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT (raceId, driverId)) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM results) p ANTI JOIN qualifying c ON c.raceId = p.raceId AND c.driverId = p.driverId) AS unused_parents
FROM qualifying c ANTI JOIN results p ON c.raceId = p.raceId AND c.driverId = p.driverId
UNION ALL
SELECT 'complaint_notes' AS child, 'complaint_id' AS child_key, 'complaints' AS parent, (SELECT count(*) FROM complaint_notes) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT complaint_id) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT complaint_id FROM complaints) p ANTI JOIN complaint_notes c ON c.complaint_id = p.complaint_id) AS unused_parents
FROM complaint_notes c ANTI JOIN complaints p ON c.complaint_id = p.complaint_id
UNION ALL
SELECT 'complaint_note_versions' AS child, 'complaint_id' AS child_key, 'complaints' AS parent, (SELECT count(*) FROM complaint_note_versions) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT complaint_id) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT complaint_id FROM complaints) p ANTI JOIN complaint_note_versions c ON c.complaint_id = p.complaint_id) AS unused_parents
FROM complaint_note_versions c ANTI JOIN complaints p ON c.complaint_id = p.complaint_id
