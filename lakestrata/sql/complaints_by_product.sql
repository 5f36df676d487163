-- Complaints, distinct notes and reportable complaints per product code.
WITH n AS (SELECT complaint_id, count(*) AS n_notes FROM (SELECT DISTINCT * FROM complaint_notes) GROUP BY complaint_id),
g AS (
    SELECT c.product_code, count(DISTINCT c.complaint_id) AS complaints,
           CAST(coalesce(sum(n.n_notes), 0) AS BIGINT) AS notes,
           count(DISTINCT c.complaint_id) FILTER (WHERE CASE lower(trim(c.reportable)) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END = 'Y') AS reportable
    FROM complaints c LEFT JOIN n ON c.complaint_id = n.complaint_id
    GROUP BY c.product_code)
SELECT g.product_code, coalesce(k.name, 'Unknown') AS product, g.complaints, g.notes, g.reportable
FROM g LEFT JOIN (SELECT code_id, coalesce(name, 'Unknown') AS name FROM complaint_codes) k ON g.product_code = k.code_id
