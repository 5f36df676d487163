-- Days from opening to the first closure note, per project and quarter opened.
WITH closed AS (SELECT complaint_id, min(created_at) AS closed_at FROM complaint_notes WHERE note_type = 'closure' GROUP BY complaint_id),
taken AS (
    SELECT project_id, date_trunc('quarter', opened_at)::DATE AS quarter, k.closed_at,
           (epoch_us(k.closed_at) - epoch_us(c.opened_at)) / 86400000000.0 AS days
    FROM complaints c LEFT JOIN closed k ON c.complaint_id = k.complaint_id)
SELECT project_id, quarter, count(*) AS complaints, count(closed_at) AS closed, count(closed_at) / count(*) AS closed_share,
       median(days) AS median_days, max(days) AS longest_days
FROM taken GROUP BY project_id, quarter
