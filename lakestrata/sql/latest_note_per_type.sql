-- Newest whole note per complaint and type.
SELECT complaint_id, note_type, note_text, created_at, edited_at FROM (
    SELECT *, row_number() OVER (PARTITION BY complaint_id, note_type
                                 ORDER BY created_at DESC, edited_at DESC NULLS LAST, note_text DESC NULLS LAST) AS rn
    FROM complaint_notes) WHERE rn = 1
