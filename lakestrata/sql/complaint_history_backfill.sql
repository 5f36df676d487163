-- One audit row per non-empty id range of width 10,000.
SELECT CAST(floor(complaint_id / 10000) * 10000 AS BIGINT) AS range_start,
       CAST(floor(complaint_id / 10000) * 10000 + 10000 AS BIGINT) AS range_end,
       count(*) AS rows, min(complaint_id) AS min_id, max(complaint_id) AS max_id
FROM complaints GROUP BY 1, 2
