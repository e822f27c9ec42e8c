-- Per typist and day: lesson count, characters, errors and mean words per minute.
WITH daily_l AS (
    SELECT user_id, substr("timeStamp", 1, 10) AS day,
           count(*) AS num_lessons,
           CAST(sum(length) AS BIGINT) AS total_chars,
           CAST(sum(errors) AS BIGINT) AS total_errors,
           avg(CASE WHEN isnan(speed) THEN NULL ELSE speed END / CAST(5.0 AS DOUBLE)) AS avg_wpm
    FROM lesson_log
    GROUP BY user_id, substr("timeStamp", 1, 10)
)
SELECT user_id, day, num_lessons, total_chars, total_errors, avg_wpm FROM daily_l
