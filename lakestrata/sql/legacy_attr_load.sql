-- Wide legacy records rebuilt from attribute rows, decoded, masked and normalized.
WITH attrs AS (SELECT * FROM complaint_attrs),
cells AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, max(text_value) OVER (PARTITION BY record_id, field_id, CASE WHEN grid_id IS NULL THEN seq_no END, grid_id, grid_row) AS max_text,
               row_number() OVER (PARTITION BY record_id, field_id, CASE WHEN grid_id IS NULL THEN seq_no END, grid_id, grid_row
                                  ORDER BY updated_at DESC, value_id DESC) AS rn
        FROM attrs) WHERE rn = 1),
decoded AS (SELECT c.*, k.name AS code_name FROM cells c LEFT JOIN complaint_codes k ON c.code_value = k.code_id)
SELECT record_id, 3 AS source_id,
       max(CASE WHEN grid_id IS NULL AND field_id = 101 THEN code_name END) AS status,
       max(CASE WHEN grid_id IS NULL AND field_id = 102 THEN code_name END) AS product,
       max(CASE WHEN grid_id IS NULL AND field_id = 103 THEN code_name END) AS failure,
       max(CASE WHEN grid_id IS NULL AND field_id = 104 THEN code_name END) AS region,
       max(CASE WHEN grid_id IS NULL AND field_id = 105 THEN code_name END) AS hazard,
       max(CASE WHEN grid_id IS NULL AND field_id = 106 THEN code_name END) AS outcome,
       max(CASE WHEN grid_id IS NULL AND field_id = 107 THEN code_name END) AS part,
       max(CASE WHEN grid_id IS NULL AND field_id = 108 THEN code_name END) AS evaluation,
       regexp_replace(regexp_replace(regexp_replace(max(CASE WHEN grid_id IS NULL AND field_id = 201 THEN max_text END), '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS text_1,
       regexp_replace(regexp_replace(regexp_replace(max(CASE WHEN grid_id IS NULL AND field_id = 202 THEN max_text END), '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS text_2,
       regexp_replace(regexp_replace(regexp_replace(max(CASE WHEN grid_id IS NULL AND field_id = 203 THEN max_text END), '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS text_3,
       regexp_replace(regexp_replace(regexp_replace(max(CASE WHEN grid_id IS NULL AND field_id = 204 THEN max_text END), '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS text_4,
       regexp_replace(regexp_replace(regexp_replace(max(CASE WHEN grid_id IS NULL AND field_id = 205 THEN max_text END), '\+\d{6,18}|\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}|\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}|\+\d{1,3}-\d{6,9}|\+\d{1,3}-\d{2,5}\s\d{3,5}|\+\d{4}-\d{3}-\d{4}|\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}|\+\d{3}-\d{3}-\d{4}|\+\d{3}-\d-\d{4}-\d{3}|\+\d{3}-\d{2}-\d{7}|\+\d{3}-\d{3}-\d{5}|\+\d{1,3}', '{{PHONE}}', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b', '{{EMAIL}}', 'g'), '(?:Prof\. Dr\.|Prof\.Dr\.|Prof\. dr\.|Prof\.dr\.|Mr\./Mrs\.|Mr\./Ms\.|Mrs\.|Prof\.|Dr\.|Mr\.|Ms\.)\s?\w+|(?:Miss|Herr|Frau|Fräulein)\s\w+', '{{NAME}}', 'g') AS text_5,
       max(CASE WHEN grid_id IS NULL AND field_id = 301 THEN date_value END) AS date_1,
       max(CASE WHEN grid_id IS NULL AND field_id = 302 THEN date_value END) AS date_2,
       max(CASE WHEN grid_id IS NULL AND field_id = 303 THEN date_value END) AS date_3,
       CASE lower(trim(max(CASE WHEN grid_id IS NULL AND field_id = 401 THEN text_value END))) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END AS flag_1,
       CASE lower(trim(max(CASE WHEN grid_id IS NULL AND field_id = 402 THEN text_value END))) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' END AS flag_2,
       max(CASE WHEN grid_id = 5017 AND grid_row = 1 AND field_id = 501 THEN code_name END) AS grid_part,
       max(CASE WHEN grid_id = 5027 AND grid_row = 1 AND field_id = 502 THEN code_name END) AS grid_evaluation
FROM decoded GROUP BY record_id
