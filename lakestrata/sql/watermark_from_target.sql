-- Newest change (or load) already in the target; a fixed default when empty.
SELECT coalesce(CAST(coalesce(max(updated_at), max(loaded_at)) AS TIMESTAMP), TIMESTAMP '1900-01-01 01:00:00') AS mark
FROM complaints
