-- Every coded column replaced by its label from the shared code table.
SELECT c.complaint_id, s.name AS status, p.name AS product, f.name AS failure, r.name AS region,
       h.name AS hazard, o.name AS outcome
FROM complaints c
LEFT JOIN complaint_codes s ON c.status_id = s.code_id
LEFT JOIN complaint_codes p ON c.product_code = p.code_id
LEFT JOIN complaint_codes f ON c.failure_code = f.code_id
LEFT JOIN complaint_codes r ON c.region_code = r.code_id
LEFT JOIN complaint_codes h ON c.hazard_code = h.code_id
LEFT JOIN complaint_codes o ON c.outcome_code = o.code_id
