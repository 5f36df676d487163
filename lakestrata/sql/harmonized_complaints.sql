-- All complaints in one table: coded records with their notes (source 1) and legacy records (source 3).
WITH cells AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, max(text_value) OVER (PARTITION BY record_id, field_id, CASE WHEN grid_id IS NULL THEN seq_no END, grid_id, grid_row) AS max_text,
               row_number() OVER (PARTITION BY record_id, field_id, CASE WHEN grid_id IS NULL THEN seq_no END, grid_id, grid_row
                                  ORDER BY updated_at DESC, value_id DESC) AS rn
        FROM complaint_attrs) WHERE rn = 1),
decoded AS (SELECT c.*, k.name AS code_name FROM cells c LEFT JOIN complaint_codes k ON c.code_value = k.code_id),
notes AS (
    SELECT complaint_id, 'INVESTIGATION:' || chr(10) || coalesce(string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'investigation'), ' ') || chr(10) ||
           'CUSTOMER:' || chr(10) || coalesce(string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'customer'), ' ') || chr(10) ||
           'INTERNAL:' || chr(10) || coalesce(string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'internal'), ' ') || chr(10) ||
           'CLOSURE:' || chr(10) || coalesce(string_agg(note_text, chr(10) ORDER BY edited_at ASC NULLS FIRST, created_at ASC, note_text ASC) FILTER (WHERE note_type = 'closure'), ' ') AS notes
    FROM complaint_notes GROUP BY complaint_id),
both_sources AS (
    SELECT c.complaint_id AS record_id, 1 AS source_id, s.name AS status, p.name AS product, f.name AS failure, r.name AS region,
           h.name AS hazard, o.name AS outcome, NULL AS part, NULL AS evaluation, CASE lower(trim(c.reportable)) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END AS reportable,
           CASE lower(trim(c.patient_involved)) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END AS patient_involved,
           [c.description, c.resolution, coalesce(n.notes, 'INVESTIGATION:' || chr(10) || ' ' || chr(10) || 'CUSTOMER:' || chr(10) || ' ' || chr(10) || 'INTERNAL:' || chr(10) || ' ' || chr(10) || 'CLOSURE:' || chr(10) || ' ')] AS texts,
           c.opened_at, c.updated_at AS source_updated_at
    FROM complaints c
    LEFT JOIN notes n ON c.complaint_id = n.complaint_id
    LEFT JOIN complaint_codes s ON c.status_id = s.code_id
    LEFT JOIN complaint_codes p ON c.product_code = p.code_id
    LEFT JOIN complaint_codes f ON c.failure_code = f.code_id
    LEFT JOIN complaint_codes r ON c.region_code = r.code_id
    LEFT JOIN complaint_codes h ON c.hazard_code = h.code_id
    LEFT JOIN complaint_codes o ON c.outcome_code = o.code_id
    UNION ALL
    SELECT record_id, 3 AS source_id,
           max(CASE WHEN grid_id IS NULL AND field_id = 101 THEN code_name END) AS status,
           max(CASE WHEN grid_id IS NULL AND field_id = 102 THEN code_name END) AS product,
           max(CASE WHEN grid_id IS NULL AND field_id = 103 THEN code_name END) AS failure,
           max(CASE WHEN grid_id IS NULL AND field_id = 104 THEN code_name END) AS region,
           max(CASE WHEN grid_id IS NULL AND field_id = 105 THEN code_name END) AS hazard,
           max(CASE WHEN grid_id IS NULL AND field_id = 106 THEN code_name END) AS outcome,
           max(CASE WHEN grid_id IS NULL AND field_id = 107 THEN code_name END) AS part,
           max(CASE WHEN grid_id IS NULL AND field_id = 108 THEN code_name END) AS evaluation,
           CASE lower(trim(max(CASE WHEN grid_id IS NULL AND field_id = 401 THEN text_value END))) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END AS reportable,
           CASE lower(trim(max(CASE WHEN grid_id IS NULL AND field_id = 402 THEN text_value END))) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END AS patient_involved,
           [max(CASE WHEN grid_id IS NULL AND field_id = 201 THEN max_text END),
            max(CASE WHEN grid_id IS NULL AND field_id = 202 THEN max_text END), NULL] AS texts,
           max(CASE WHEN grid_id IS NULL AND field_id = 301 THEN date_value END) AS opened_at, max(updated_at) AS source_updated_at
    FROM decoded GROUP BY record_id),
masked AS (
    SELECT *, list_transform(texts, lambda t: regexp_replace(regexp_replace(regexp_replace(t,
               '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'),
               '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'),
               '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g')) AS clean
    FROM both_sources)
SELECT record_id, source_id, status, product, failure, region, hazard, outcome, part, evaluation, reportable, patient_involved,
       clean[1] AS description, clean[2] AS resolution, clean[3] AS notes, opened_at, source_updated_at,
       'run-0001' AS run_id, TIMESTAMP '2026-12-01 00:00:00' AS loaded_at, TIMESTAMP '2026-12-01 00:00:00' AS updated_at
FROM masked
