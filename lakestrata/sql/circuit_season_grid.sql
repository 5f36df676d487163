-- Every circuit against every season, races held there (0 where none).
WITH seasons AS (SELECT DISTINCT year AS season FROM races)
SELECT c.circuitId AS circuit_id, c.name AS circuit_name, s.season,
       (SELECT count(*) FROM races r WHERE r.circuitId = c.circuitId AND r.year = s.season) AS races_held
FROM circuits c, seasons s
