-- Both text columns with every run of white space turned into one space and the ends trimmed.
SELECT complaint_id,
       trim(regexp_replace(description, '[ \t\n\r\x0B\x0C]+', ' ', 'g')) AS description,
       trim(regexp_replace(resolution, '[ \t\n\r\x0B\x0C]+', ' ', 'g')) AS resolution
FROM complaints
