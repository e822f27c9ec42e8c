-- The day of each stored lesson.
SELECT id, substr("timeStamp", 1, 10) AS day FROM lesson_log
