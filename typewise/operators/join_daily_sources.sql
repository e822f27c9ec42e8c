-- Daily lesson and key aggregates side by side; the null day matches the null day.
WITH daily_l AS (
    SELECT user_id, substr("timeStamp", 1, 10) AS day,
           count(*) AS num_lessons,
           CAST(sum(length) AS BIGINT) AS total_chars,
           CAST(sum(errors) AS BIGINT) AS total_errors,
           avg(CASE WHEN isnan(speed) THEN NULL ELSE speed END / CAST(5.0 AS DOUBLE)) AS avg_wpm
    FROM lesson_log
    GROUP BY user_id, substr("timeStamp", 1, 10)
),
daily_k AS (
    SELECT user_id, substr("timeStamp", 1, 10) AS day,
           CAST(sum("hitCount" + "missCount") AS BIGINT) AS total_keystrokes,
           avg("timeToType_ms") AS avg_latency
    FROM key_log
    GROUP BY user_id, substr("timeStamp", 1, 10)
),
joined AS (
    SELECT coalesce(l.user_id, k.user_id) AS user_id, coalesce(l.day, k.day) AS day,
           l.num_lessons, l.total_chars, l.total_errors, l.avg_wpm,
           k.total_keystrokes, k.avg_latency
    FROM daily_l l FULL OUTER JOIN daily_k k ON l.user_id = k.user_id AND l.day IS NOT DISTINCT FROM k.day
)
SELECT user_id, day, num_lessons, total_chars, total_errors, avg_wpm, total_keystrokes, avg_latency FROM joined
