-- Complaints changed since the mark themselves or through a note with text.
SELECT c.complaint_id,
       CASE WHEN c.loaded_at >= TIMESTAMP '2025-01-01 00:00:00' OR c.updated_at >= TIMESTAMP '2025-01-01 00:00:00' THEN 'record' ELSE 'note' END AS reason
FROM complaints c
WHERE c.loaded_at >= TIMESTAMP '2025-01-01 00:00:00' OR c.updated_at >= TIMESTAMP '2025-01-01 00:00:00'
   OR EXISTS (SELECT 1 FROM complaint_notes n WHERE n.complaint_id = c.complaint_id AND n.note_text IS NOT NULL
              AND (n.created_at >= TIMESTAMP '2025-01-01 00:00:00' OR n.edited_at >= TIMESTAMP '2025-01-01 00:00:00'))
