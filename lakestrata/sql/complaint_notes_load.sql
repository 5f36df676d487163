-- Note streams, labelled summary and hazard for complaints changed since the mark, masked.
WITH parents AS (
    SELECT c.complaint_id, c.hazard_code FROM complaints c
    WHERE c.loaded_at >= TIMESTAMP '2025-01-01 00:00:00' OR c.updated_at >= TIMESTAMP '2025-01-01 00:00:00'
       OR EXISTS (SELECT 1 FROM complaint_notes n WHERE n.complaint_id = c.complaint_id AND n.note_text IS NOT NULL
                  AND (n.created_at >= TIMESTAMP '2025-01-01 00:00:00' OR n.edited_at >= TIMESTAMP '2025-01-01 00:00:00'))),
streams AS (
    SELECT complaint_id, string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'investigation' AND note_text IS NOT NULL) AS investigation_notes, string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'customer' AND note_text IS NOT NULL) AS customer_notes, string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'internal' AND note_text IS NOT NULL) AS internal_notes, string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'closure' AND note_text IS NOT NULL) AS closure_notes,
           greatest(max(created_at), max(edited_at)) AS notes_changed_at
    FROM complaint_notes WHERE complaint_id IN (SELECT complaint_id FROM parents) GROUP BY complaint_id)
SELECT p.complaint_id, regexp_replace(regexp_replace(regexp_replace(s.investigation_notes, '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS investigation_notes, regexp_replace(regexp_replace(regexp_replace(s.customer_notes, '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS customer_notes, regexp_replace(regexp_replace(regexp_replace(s.internal_notes, '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS internal_notes, regexp_replace(regexp_replace(regexp_replace(s.closure_notes, '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS closure_notes,
       regexp_replace(regexp_replace(regexp_replace('INVESTIGATION:' || chr(10) || coalesce(s.investigation_notes, ' ') || chr(10) || 'CUSTOMER:' || chr(10) || coalesce(s.customer_notes, ' ') || chr(10) || 'INTERNAL:' || chr(10) || coalesce(s.internal_notes, ' ') || chr(10) || 'CLOSURE:' || chr(10) || coalesce(s.closure_notes, ' '), '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS all_notes,
       k.name AS hazard, s.notes_changed_at, 'run-0001' AS run_id
FROM parents p LEFT JOIN streams s ON p.complaint_id = s.complaint_id
LEFT JOIN complaint_codes k ON p.hazard_code = k.code_id
