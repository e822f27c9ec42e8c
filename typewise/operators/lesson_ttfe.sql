-- Per typist and lesson timestamp with a miss: least latency on missed keys.
WITH lesson_t AS (
    SELECT user_id, "timeStamp", substr("timeStamp", 1, 10) AS day, min("timeToType_ms") AS ttfe_lesson
    FROM key_log
    WHERE "missCount" > 0
    GROUP BY user_id, "timeStamp"
)
SELECT user_id, "timeStamp", day, ttfe_lesson FROM lesson_t
