-- MD5 of project, status, product, failure and description joined by '||', NULLs skipped.
SELECT complaint_id, md5(concat_ws('||', project_id, status_id, product_code, failure_code, description)) AS row_hash
FROM complaints
