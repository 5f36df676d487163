-- Per project and month opened: counts, reportable, distinct products, mean load delay.
SELECT project_id, CAST(date_trunc('month', opened_at) AS DATE) AS month, count(*) AS complaints,
       count(*) FILTER (WHERE CASE lower(trim(reportable)) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END = 'Y') AS reportable,
       count(DISTINCT product_code) AS products,
       avg(date_diff('second', date_trunc('second', opened_at), date_trunc('second', loaded_at))) AS mean_load_delay_s
FROM complaints GROUP BY ALL HAVING count(*) >= 1
