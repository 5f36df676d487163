-- The three most complained-about products per project, ties included.
WITH counts AS (
    SELECT project_id, product_code, count(*) AS complaints FROM complaints
    WHERE product_code IS NOT NULL GROUP BY project_id, product_code),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY project_id ORDER BY complaints DESC) AS INTEGER) AS product_rank FROM counts)
SELECT * FROM ranked WHERE product_rank <= 3
