-- Each user turn paired with the assistant turn right after it; blank inputs skipped.
WITH rec AS (
    SELECT u.conv_id, u.turn, '2026-12-01T00:00:00' AS timestamp,
           'Rewrite the following message to be more professional and less verbose.' AS instruction,
           u.text AS input, a.text AS output
    FROM conversations u JOIN conversations a
      ON a.conv_id = u.conv_id AND a.turn = u.turn + 1 AND a.role = 'assistant'
    WHERE u.role = 'user' AND u.text IS NOT NULL AND regexp_replace(u.text, '[ \t\n\x0B\f\r]+', '', 'g') <> '')
SELECT * FROM rec
