-- Qualifying order beside finishing order, place by place.
WITH entries AS (
    SELECT e.*, r.year AS race_year, r.date, r.round FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC NULLS LAST, resultId DESC NULLS LAST,
                                     points DESC NULLS LAST, positionOrder DESC NULLS LAST, constructorId DESC NULLS LAST) AS rn
        FROM results) e
    JOIN races r ON e.raceId = r.raceId WHERE rn = 1),
qualified AS (
    SELECT raceId, driverId, row_number() OVER (PARTITION BY raceId ORDER BY place NULLS FIRST, driverId NULLS FIRST) AS place
    FROM (SELECT raceId, driverId, min(position) AS place FROM qualifying WHERE raceId IN (SELECT raceId FROM races) GROUP BY raceId, driverId)),
finished AS (
    SELECT raceId, driverId, row_number() OVER (PARTITION BY raceId ORDER BY positionOrder NULLS FIRST, driverId NULLS FIRST) AS place FROM entries)
SELECT coalesce(q.raceId, f.raceId) AS race_id, coalesce(q.place, f.place)::INTEGER AS place,
       q.driverId AS qualified_driver_id, f.driverId AS finished_driver_id
FROM qualified q FULL JOIN finished f ON q.raceId = f.raceId AND q.place = f.place
