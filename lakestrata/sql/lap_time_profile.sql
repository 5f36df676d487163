-- Count, mean, sample standard deviation and extremes of lap times per race.
SELECT raceId AS race_id, count(milliseconds) AS laps, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) AS stddev_ms, min(milliseconds) AS min_ms, max(milliseconds) AS max_ms
FROM (SELECT DISTINCT * FROM lap_times)
GROUP BY raceId
