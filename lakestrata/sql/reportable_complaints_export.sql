-- Reportable complaints of all sources as lines of eight fields.
SELECT record_id, source_id,
       array_to_string(list_transform([record_id::VARCHAR, source_id::VARCHAR, strftime(opened_at, '%d-%m-%Y'), product, hazard, outcome, description, resolution],
           lambda x: coalesce(regexp_replace(regexp_replace(x, '[|"]', '', 'g'), '[\t\r\n]', ' ', 'g'), '')), '|') AS line
FROM {harmonized_complaints} h WHERE reportable = 'Y'
