-- For every project and month, the complaints opened before its end and not closed before it.
WITH closures AS (SELECT complaint_id, min(created_at) AS at FROM complaint_notes WHERE note_type = 'closure' GROUP BY complaint_id),
cases AS (SELECT project_id, opened_at, greatest(opened_at, k.at) AS closed_at, k.at IS NOT NULL AS done FROM complaints c LEFT JOIN closures k ON c.complaint_id = k.complaint_id),
months AS (
    SELECT project_id, unnest(generate_series(date_trunc('month', min(opened_at))::TIMESTAMP, (SELECT date_trunc('month', max(opened_at))::TIMESTAMP FROM complaints), INTERVAL 1 MONTH)) AS month
    FROM complaints GROUP BY project_id)
SELECT m.project_id, m.month::DATE AS month,
       count(*) FILTER (WHERE opened_at >= month) AS opened,
       count(*) FILTER (WHERE done AND closed_at >= month AND closed_at < month + INTERVAL 1 MONTH) AS closed,
       count(*) FILTER (WHERE NOT done OR closed_at >= month + INTERVAL 1 MONTH) AS open_at_end,
       avg((epoch_us(month + INTERVAL 1 MONTH) - epoch_us(opened_at)) / 86400000000.0) FILTER (WHERE NOT done OR closed_at >= month + INTERVAL 1 MONTH) AS mean_open_days
FROM months m JOIN cases c ON m.project_id = c.project_id AND c.opened_at < m.month + INTERVAL 1 MONTH
GROUP BY m.project_id, m.month
