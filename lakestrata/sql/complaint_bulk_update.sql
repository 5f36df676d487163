-- Status 100001 and update time set where failure_code >= 100800; other rows unchanged.
SELECT complaint_id, failure_code,
       CASE WHEN failure_code >= 100800 THEN 100001 ELSE status_id END AS status_id,
       CASE WHEN failure_code >= 100800 THEN TIMESTAMP '2026-12-01 00:00:00' ELSE updated_at END AS updated_at
FROM complaints
