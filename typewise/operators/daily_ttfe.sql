-- Per typist and day: mean of the lessons' least latencies on missed keys.
WITH lesson_t AS (
    SELECT user_id, "timeStamp", substr("timeStamp", 1, 10) AS day, min("timeToType_ms") AS ttfe_lesson
    FROM key_log
    WHERE "missCount" > 0
    GROUP BY user_id, "timeStamp"
),
daily_t AS (
    SELECT user_id, day, avg(ttfe_lesson) AS ttfe
    FROM lesson_t
    WHERE day IS NOT NULL
    GROUP BY user_id, day
)
SELECT user_id, day, ttfe FROM daily_t
