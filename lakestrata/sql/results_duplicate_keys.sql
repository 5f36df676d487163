-- Race and driver pairs occurring more than once in the raw results.
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS occurrences,
       count(DISTINCT {'a': resultId, 'b': constructorId, 'c': number, 'd': grid, 'e': position, 'f': positionText,
                       'g': positionOrder, 'h': points, 'i': laps, 'j': time, 'k': milliseconds, 'l': fastestLap,
                       'm': rank, 'n': fastestLapTime, 'o': fastestLapSpeed, 'p': statusId, 'q': file_date}) AS distinct_rows,
       count(DISTINCT file_date) AS drops, count(DISTINCT resultId) AS result_ids
FROM results GROUP BY raceId, driverId HAVING count(*) > 1
