-- Each complaint's notes numbered from 1 by creation time (ties by type, text, edit time).
SELECT complaint_id,
       CAST(row_number() OVER (PARTITION BY complaint_id
                               ORDER BY created_at ASC NULLS FIRST, note_type ASC NULLS FIRST,
                                        note_text ASC NULLS FIRST, edited_at ASC NULLS FIRST) AS INTEGER) AS seq_no,
       created_at, note_type, note_text
FROM complaint_notes
