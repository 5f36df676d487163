-- First load of every coded complaint into an empty harmonized table.
SELECT c.complaint_id, 1 AS source_id, c.project_id, s.name AS status, p.name AS product, f.name AS failure,
       r.name AS region, h.name AS hazard, o.name AS outcome,
       CASE lower(trim(c.reportable)) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END AS reportable, CASE lower(trim(c.patient_involved)) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END AS patient_involved,
       regexp_replace(regexp_replace(regexp_replace(c.description, '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS description, regexp_replace(regexp_replace(regexp_replace(c.resolution, '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS resolution,
       c.opened_at, c.loaded_at AS source_loaded_at, c.updated_at AS source_updated_at,
       'run-0001' AS run_id, TIMESTAMP '2026-12-01 00:00:00' AS loaded_at, TIMESTAMP '2026-12-01 00:00:00' AS updated_at
FROM complaints c
LEFT JOIN complaint_codes s ON c.status_id = s.code_id
LEFT JOIN complaint_codes p ON c.product_code = p.code_id
LEFT JOIN complaint_codes f ON c.failure_code = f.code_id
LEFT JOIN complaint_codes r ON c.region_code = r.code_id
LEFT JOIN complaint_codes h ON c.hazard_code = h.code_id
LEFT JOIN complaint_codes o ON c.outcome_code = o.code_id
