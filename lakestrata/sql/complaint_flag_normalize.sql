-- Yes/no text flags as Y, N or NULL.
SELECT complaint_id, CASE lower(trim(reportable)) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END AS reportable, CASE lower(trim(patient_involved)) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END AS patient_involved
FROM complaints
