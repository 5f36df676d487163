-- Complaints in which no required field is NULL.
SELECT complaint_id, status_id, product_code, failure_code, region_code, reportable, description FROM complaints
WHERE status_id IS NOT NULL AND product_code IS NOT NULL AND failure_code IS NOT NULL AND region_code IS NOT NULL
  AND reportable IS NOT NULL AND description IS NOT NULL
