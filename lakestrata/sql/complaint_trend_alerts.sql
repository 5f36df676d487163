-- Product months with more complaints than the mean plus three deviations of the twelve months before.
WITH dated AS (SELECT product_code, date_trunc('month', opened_at)::DATE AS month FROM complaints WHERE opened_at IS NOT NULL),
series AS (
    SELECT p.product_code, unnest(generate_series(p.first, (SELECT max(month) FROM dated), INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT product_code, min(month) AS first FROM dated WHERE product_code IS NOT NULL GROUP BY product_code) p),
counted AS (
    SELECT s.product_code, s.month, count(d.month) AS complaints
    FROM series s LEFT JOIN dated d ON s.product_code = d.product_code AND s.month = d.month GROUP BY s.product_code, s.month),
seen AS (
    SELECT *, count(*) OVER w AS months, sum(complaints) OVER w AS total, sum(complaints * complaints) OVER w AS squares FROM counted
    WINDOW w AS (PARTITION BY product_code ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT product_code, month, complaints, total / 12 AS mean_before, sqrt(12 * squares - total * total) / 12 AS sd_before
FROM seen WHERE months = 12 AND complaints >= 3 AND 12 * complaints > total
  AND (12 * complaints - total) * (12 * complaints - total) > 9 * (12 * squares - total * total)
