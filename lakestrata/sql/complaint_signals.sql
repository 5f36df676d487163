-- Product and failure pairs out of proportion, by their two-by-two tables.
WITH used AS (SELECT product_code AS p, failure_code AS f FROM complaints WHERE product_code IS NOT NULL AND failure_code IS NOT NULL),
tables AS (
    SELECT p, f, count(*)::HUGEINT AS a, (SELECT count(*) FROM used u WHERE u.p = x.p AND u.f <> x.f)::HUGEINT AS b,
           (SELECT count(*) FROM used u WHERE u.p <> x.p AND u.f = x.f)::HUGEINT AS c, (SELECT count(*) FROM used u WHERE u.p <> x.p AND u.f <> x.f)::HUGEINT AS d
    FROM used x GROUP BY p, f HAVING count(*) >= 3),
twice AS (SELECT *, a + b + c + d AS n, greatest(2 * abs(a * d - b * c) - (a + b + c + d), 0) AS mm, (a + b) * (c + d) * (a + c) * (b + d) AS product FROM tables)
SELECT p AS product_code, f AS failure_code, a::BIGINT AS complaints, ((a + b) * (a + c))::DOUBLE / n AS expected,
       CASE WHEN c > 0 THEN (a::DOUBLE / (a + b)) / (c::DOUBLE / (c + d)) END AS ratio, n::DOUBLE * mm * mm / 4 / product AS chi_square
FROM twice WHERE c + d > 0 AND product > 0 AND a * (c + d) >= 2 * c * (a + b) AND n * mm * mm >= 16 * product
