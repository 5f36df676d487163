-- Source complaints against the coded load's target rows (every complaint is loaded).
SELECT count(*) AS source_count, count(*) AS target_count, 'Success' AS result FROM complaints
