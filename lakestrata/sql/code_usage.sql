-- Complaints and legacy records that use each code.
SELECT k.code_id, k.category, k.name, k.active, coalesce(u.complaints, 0) AS complaints, u.last_used, coalesce(a.legacy_records, 0) AS legacy_records
FROM complaint_codes k
LEFT JOIN (
    SELECT code, count(*) AS complaints, max(opened_at) AS last_used
    FROM (SELECT opened_at, unnest(list_distinct([status_id, product_code, failure_code, region_code, hazard_code, outcome_code])) AS code FROM complaints)
    GROUP BY code) u ON k.code_id = u.code
LEFT JOIN (SELECT code_value, count(DISTINCT record_id) AS legacy_records FROM complaint_attrs GROUP BY code_value) a ON k.code_id = a.code_value
