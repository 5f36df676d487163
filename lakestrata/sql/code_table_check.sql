-- Code ids repeated, without a name, or used but absent from the code table.
WITH per_code AS (
    SELECT code_id, count(*) AS copies, max(CASE WHEN name IS NULL OR trim(name) = '' THEN 1 ELSE 0 END) AS blank
    FROM complaint_codes GROUP BY code_id),
used AS (
    SELECT status_id AS code_id FROM complaints UNION ALL SELECT product_code FROM complaints
    UNION ALL SELECT failure_code FROM complaints UNION ALL SELECT region_code FROM complaints
    UNION ALL SELECT hazard_code FROM complaints UNION ALL SELECT outcome_code FROM complaints
    UNION ALL SELECT code_value FROM complaint_attrs),
uses AS (SELECT code_id, count(*) AS uses FROM used WHERE code_id IS NOT NULL GROUP BY code_id),
j AS (
    SELECT coalesce(p.code_id, u.code_id) AS code_id,
           concat_ws(',', CASE WHEN p.copies > 1 THEN 'repeated' END, CASE WHEN p.blank = 1 THEN 'no_name' END,
                     CASE WHEN p.code_id IS NULL THEN 'unknown' END) AS problem,
           coalesce(u.uses, 0) AS uses
    FROM per_code p FULL JOIN uses u ON p.code_id = u.code_id)
SELECT * FROM j WHERE problem <> ''
