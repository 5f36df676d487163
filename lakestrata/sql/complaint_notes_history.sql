-- Periods in which a complaint's note summary stayed the same, load by load.
WITH loads AS (SELECT DISTINCT load_date AS load_at FROM complaint_note_versions),
standing AS (
    SELECT * FROM (
        SELECT l.load_at, v.*, row_number() OVER (PARTITION BY l.load_at, v.complaint_id, v.note_id ORDER BY v.edited_at DESC NULLS LAST, v.version_id DESC) AS rn
        FROM loads l JOIN complaint_note_versions v ON v.load_date <= l.load_at) WHERE rn = 1),
summaries AS (
    SELECT complaint_id, load_at, 'INVESTIGATION:' || chr(10) || coalesce(string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'investigation'), ' ') || chr(10) ||
           'CUSTOMER:' || chr(10) || coalesce(string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'customer'), ' ') || chr(10) ||
           'INTERNAL:' || chr(10) || coalesce(string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'internal'), ' ') || chr(10) ||
           'CLOSURE:' || chr(10) || coalesce(string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'closure'), ' ') AS notes
    FROM standing GROUP BY complaint_id, load_at),
changes AS (
    SELECT * FROM (SELECT *, lag(notes) OVER (PARTITION BY complaint_id ORDER BY load_at) AS last FROM (
        SELECT complaint_id, load_at, regexp_replace(regexp_replace(regexp_replace(notes,
               '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'),
               '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'),
               '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS notes FROM summaries))
    WHERE last IS NULL OR last <> notes),
periods AS (
    SELECT complaint_id, notes AS summary, load_at AS start_date, coalesce(lead(load_at) OVER (PARTITION BY complaint_id ORDER BY load_at), DATE '9999-12-31') AS end_date
    FROM changes)
SELECT complaint_id, summary, CASE WHEN end_date = DATE '9999-12-31' THEN 'Y' ELSE 'N' END AS active_status, start_date, end_date FROM periods
