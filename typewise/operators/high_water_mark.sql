-- Per typist: the newest stored lesson timestamp.
SELECT user_id, max("timeStamp") AS mark FROM lesson_log GROUP BY user_id
