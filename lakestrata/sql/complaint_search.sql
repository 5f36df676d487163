-- The ten best complaints for the name of every failure, by BM25 over all sources.
WITH texts AS (
    SELECT record_id, source_id, regexp_extract_all(concat_ws(chr(10), description, resolution, notes), '[\p{L}\p{Nd}]+') AS words
    FROM {harmonized_complaints} h),
stats AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM texts),
held AS (SELECT record_id, source_id, length, word, count(*) AS f FROM (SELECT record_id, source_id, len(words) AS length, lower(unnest(words)) AS word FROM texts) GROUP BY ALL),
rows_with AS (SELECT word, count(*) AS n FROM held GROUP BY word),
asked AS (SELECT DISTINCT code_id AS search_id, lower(unnest(regexp_extract_all(name, '[\p{L}\p{Nd}]+'))) AS word FROM complaint_codes WHERE category = 'failure'),
scores AS (
    SELECT search_id, record_id, source_id, round(sum(ln(1 + (s.n - r.n + 0.5) / (r.n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
    FROM asked a JOIN held h ON a.word = h.word JOIN rows_with r ON a.word = r.word CROSS JOIN stats s
    GROUP BY search_id, record_id, source_id)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY score DESC, record_id, source_id) AS place, record_id, source_id, score
FROM scores QUALIFY place <= 10
