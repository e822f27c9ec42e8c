-- Per typist and day: one minus the error rate.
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
lesson_t AS (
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
),
joined AS (
    SELECT coalesce(l.user_id, k.user_id) AS user_id, coalesce(l.day, k.day) AS day,
           l.num_lessons, l.total_chars, l.total_errors, l.avg_wpm,
           k.total_keystrokes, k.avg_latency
    FROM daily_l l FULL OUTER JOIN daily_k k ON l.user_id = k.user_id AND l.day IS NOT DISTINCT FROM k.day
),
with_ttfe AS (
    SELECT j.*, t.ttfe
    FROM joined j LEFT JOIN daily_t t ON j.user_id = t.user_id AND j.day = t.day
),
filled AS (
    SELECT user_id, day, num_lessons,
           coalesce(total_chars, 0) AS total_chars,
           coalesce(total_errors, 0) AS total_errors,
           avg_wpm,
           coalesce(total_keystrokes, 0) AS total_keystrokes,
           avg_latency, ttfe
    FROM with_ttfe
),
rated AS (
    SELECT *,
           CASE WHEN total_chars > 0 THEN total_errors / total_chars END AS error_rate,
           CASE WHEN strftime(try_strptime(day, '%Y-%m-%d'), '%Y-%m-%d') = day THEN day END AS date
    FROM filled
),
rolled AS (
    SELECT *,
           CAST(1.0 AS DOUBLE) - error_rate AS avg_accuracy,
           avg(avg_wpm) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_wpm,
           avg(avg_wpm) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30d_wpm,
           avg(error_rate) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_error_rate,
           avg(error_rate) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30d_error_rate,
           avg(avg_latency) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_latency
    FROM rated
    WINDOW w AS (PARTITION BY user_id ORDER BY date ASC NULLS LAST, day ASC NULLS LAST)
)
SELECT user_id, day, avg_accuracy FROM rolled
