-- Complaints kept when hazard_code >= 101350 is false or unknown.
SELECT complaint_id, hazard_code, status_id, description FROM complaints
WHERE NOT coalesce(hazard_code >= 101350, false)
