-- Wins per driver full name over the raw results.
SELECT d.name.forename || ' ' || d.name.surname AS name, count(*) AS number_of_wins
FROM results r JOIN drivers d ON r.driverId = d.driverId
WHERE r.position = 1
GROUP BY 1
