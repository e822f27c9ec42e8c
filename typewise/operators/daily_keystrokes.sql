-- Per typist and day of the key rows: keystrokes and mean latency.
WITH daily_k AS (
    SELECT user_id, substr("timeStamp", 1, 10) AS day,
           CAST(sum("hitCount" + "missCount") AS BIGINT) AS total_keystrokes,
           avg("timeToType_ms") AS avg_latency
    FROM key_log
    GROUP BY user_id, substr("timeStamp", 1, 10)
)
SELECT user_id, day, total_keystrokes, avg_latency FROM daily_k
