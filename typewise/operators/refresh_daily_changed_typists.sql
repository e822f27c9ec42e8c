-- The rebuilt daily report of the typists the incremental import touched.
WITH files AS (
    SELECT DISTINCT user_id, export_id, exported_at FROM lesson_exports
),
newest AS (
    SELECT user_id, export_id
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC, export_id DESC) AS rn
          FROM files)
    WHERE rn = 1
),
marks AS (
    SELECT user_id, max("timeStamp") AS mark FROM lesson_log GROUP BY user_id
),
imported AS (
    SELECT e.*
    FROM lesson_exports e
    JOIN newest n ON e.user_id = n.user_id AND e.export_id = n.export_id
    LEFT JOIN marks m ON e.user_id = m.user_id
    WHERE m.mark IS NULL OR e."timeStamp" > m.mark
),
new_lessons AS (
    SELECT user_id, "timeStamp", layout, "textType", length, time AS time_ms, errors, CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed
    FROM imported
),
new_entries AS (
    SELECT user_id, "timeStamp", unnest(histogram) AS h FROM imported
),
new_keys AS (
    SELECT user_id, "timeStamp",
           CASE WHEN regexp_full_match(h."codePoint", '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(h."codePoint", '\.0+$', '') AS BIGINT) END AS "codePoint",
           h."hitCount" AS "hitCount", h."missCount" AS "missCount", h."timeToType" AS "timeToType_ms"
    FROM new_entries
),
new_keys_decoded AS (
    SELECT user_id, "timeStamp", "codePoint", CASE WHEN "codePoint" BETWEEN 0 AND 1114111 AND NOT ("codePoint" BETWEEN 55296 AND 57343) THEN chr(CAST("codePoint" AS INTEGER)) END AS key,
           "hitCount", "missCount", "timeToType_ms"
    FROM new_keys
),
all_lessons AS (
    SELECT user_id, "timeStamp", layout, "textType", length, time_ms, errors, speed FROM lesson_log
    UNION ALL
    SELECT * FROM new_lessons
),
all_keys AS (
    SELECT user_id, "timeStamp", "codePoint", key, "hitCount", "missCount", "timeToType_ms" FROM key_log
    UNION ALL
    SELECT * FROM new_keys_decoded
),
daily_l AS (
    SELECT user_id, substr("timeStamp", 1, 10) AS day,
           count(*) AS num_lessons,
           CAST(sum(length) AS BIGINT) AS total_chars,
           CAST(sum(errors) AS BIGINT) AS total_errors,
           avg(CASE WHEN isnan(speed) THEN NULL ELSE speed END / CAST(5.0 AS DOUBLE)) AS avg_wpm
    FROM all_lessons
    GROUP BY user_id, substr("timeStamp", 1, 10)
),
daily_k AS (
    SELECT user_id, substr("timeStamp", 1, 10) AS day,
           CAST(sum("hitCount" + "missCount") AS BIGINT) AS total_keystrokes,
           avg("timeToType_ms") AS avg_latency
    FROM all_keys
    GROUP BY user_id, substr("timeStamp", 1, 10)
),
lesson_t AS (
    SELECT user_id, "timeStamp", substr("timeStamp", 1, 10) AS day, min("timeToType_ms") AS ttfe_lesson
    FROM all_keys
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
),
touched AS (
    SELECT user_id FROM new_lessons UNION SELECT user_id FROM new_keys_decoded
)
SELECT user_id, date, num_lessons, total_chars, total_errors, avg_wpm, total_keystrokes, avg_latency, ttfe, error_rate, avg_accuracy, rolling_7d_wpm, rolling_30d_wpm, rolling_7d_error_rate, rolling_30d_error_rate, rolling_7d_latency FROM rolled WHERE user_id IN (SELECT user_id FROM touched)
