-- Stored lesson content that appears more than once.
SELECT user_id, "timeStamp", layout, "textType", length, time_ms, errors, speed, count(*) AS copies
FROM lesson_log
GROUP BY user_id, "timeStamp", layout, "textType", length, time_ms, errors, speed
HAVING count(*) >= 2
