-- Text after the last assistant marker, white space stripped.
WITH rec AS (
    SELECT u.conv_id, u.turn, '2026-12-01T00:00:00' AS timestamp,
           'Rewrite the following message to be more professional and less verbose.' AS instruction,
           u.text AS input, a.text AS output
    FROM conversations u JOIN conversations a
      ON a.conv_id = u.conv_id AND a.turn = u.turn + 1 AND a.role = 'assistant'
    WHERE u.role = 'user' AND u.text IS NOT NULL AND regexp_replace(u.text, '[ \t\n\x0B\f\r]+', '', 'g') <> ''),
chat AS (
    SELECT conv_id, turn,
           '<|system|>' || chr(10) || instruction || '</s>' || chr(10) || '<|user|>' || chr(10) || input || '</s>' || chr(10)
             || '<|assistant|>' || chr(10) || output || '</s>' AS text,
           '<|system|>' || chr(10) || instruction || '</s>' || chr(10) || '<|user|>' || chr(10) || input || '</s>' || chr(10)
             || '<|assistant|>' || chr(10) AS prompt
    FROM rec)
SELECT conv_id, turn,
       regexp_replace(string_split(text, '<|assistant|>')[-1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS reply
FROM chat
