-- Stored key rows whose lesson is missing.
SELECT k.user_id, k."timeStamp", count(*) AS key_rows
FROM key_log k
WHERE NOT EXISTS (SELECT 1 FROM lesson_log l WHERE l.user_id = k.user_id AND l."timeStamp" = k."timeStamp")
GROUP BY k.user_id, k."timeStamp"
