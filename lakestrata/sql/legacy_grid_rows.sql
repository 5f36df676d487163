-- Grid rows of legacy records changed since the mark, newest versions decoded.
WITH attrs AS (
    SELECT * FROM complaint_attrs WHERE grid_id IS NOT NULL
    AND record_id IN (SELECT record_id FROM complaint_attrs WHERE updated_at >= TIMESTAMP '2025-01-01 00:00:00')),
cells AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, max(text_value) OVER (PARTITION BY record_id, field_id, CASE WHEN grid_id IS NULL THEN seq_no END, grid_id, grid_row) AS max_text,
               row_number() OVER (PARTITION BY record_id, field_id, CASE WHEN grid_id IS NULL THEN seq_no END, grid_id, grid_row
                                  ORDER BY updated_at DESC, value_id DESC) AS rn
        FROM attrs) WHERE rn = 1),
decoded AS (SELECT c.*, k.name AS code_name FROM cells c LEFT JOIN complaint_codes k ON c.code_value = k.code_id)
SELECT record_id, grid_id, grid_row,
       max(CASE WHEN field_id = 501 THEN code_name END) AS part,
       max(CASE WHEN field_id = 502 THEN code_name END) AS evaluation,
       max(CASE WHEN field_id = 503 THEN text_value END) AS text
FROM decoded GROUP BY record_id, grid_id, grid_row
