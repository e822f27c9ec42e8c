-- Stored lessons without key rows.
SELECT l.user_id, l."timeStamp", count(*) AS lesson_rows
FROM lesson_log l
WHERE NOT EXISTS (SELECT 1 FROM key_log k WHERE k.user_id = l.user_id AND k."timeStamp" = l."timeStamp")
GROUP BY l.user_id, l."timeStamp"
