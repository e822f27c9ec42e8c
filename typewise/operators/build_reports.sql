-- Rows written to each of the five report outputs.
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
),
totals AS (
    SELECT user_id, key,
           CAST(sum("hitCount" + "missCount") AS BIGINT) AS attempts,
           CAST(sum("missCount") AS BIGINT) AS errors,
           avg("timeToType_ms") AS avg_latency,
           max("timeStamp") AS last_timestamp
    FROM key_log
    WHERE key IS NOT NULL AND key <> ''
    GROUP BY user_id, key
),
ttke AS (
    SELECT user_id, key, min("timeToType_ms") AS ttke
    FROM key_log
    WHERE key IS NOT NULL AND key <> '' AND "missCount" > 0
    GROUP BY user_id, key
),
summary AS (
    SELECT t.*, x.ttke
    FROM totals t LEFT JOIN ttke x ON t.user_id = x.user_id AND t.key = x.key
),
imputed AS (
    SELECT *,
           CAST(CASE WHEN attempts > 0 THEN errors / attempts ELSE 0.0 END AS DOUBLE) AS miss_rate,
           coalesce(avg_latency, median(avg_latency) OVER (PARTITION BY user_id)) AS lat
    FROM summary
),
scaled AS (
    SELECT *, quantile_cont(lat, 0.95) OVER (PARTITION BY user_id) AS p95_raw
    FROM imputed
),
terms AS (
    SELECT *,
           CASE WHEN p95_raw <= 0 THEN CAST(1.0 AS DOUBLE) ELSE p95_raw END AS p95,
           CAST(CASE WHEN coalesce(attempts, 0) < 200 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS rarity_penalty
    FROM scaled
),
normed AS (
    SELECT *,
           CAST(CASE WHEN lat / p95 < 0 THEN 0.0 WHEN lat / p95 > 1 THEN 1.0 ELSE lat / p95 END AS DOUBLE) AS norm_latency,
           CAST(CASE WHEN miss_rate < 0 THEN 0.0 WHEN miss_rate > 1 THEN 1.0 ELSE miss_rate END AS DOUBLE) AS miss_clip
    FROM terms
),
scored AS (
    SELECT *, CAST(0.6 AS DOUBLE) * miss_clip + CAST(0.3 AS DOUBLE) * norm_latency + CAST(0.1 AS DOUBLE) * rarity_penalty AS weak_score
    FROM normed
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weak_score DESC NULLS LAST, key) AS rn
    FROM scored
    WHERE attempts >= 200
),
counts AS (
    SELECT (SELECT count(*) FROM rolled) AS d, (SELECT count(*) FROM scored) AS k,
           (SELECT count(*) FROM ranked WHERE rn <= 20) AS w
)
SELECT 'daily_table' AS output, d AS rows FROM counts
UNION ALL SELECT 'daily_csv', d FROM counts
UNION ALL SELECT 'key_table', k FROM counts
UNION ALL SELECT 'key_csv', k FROM counts
UNION ALL SELECT 'weak_keys_csv', w FROM counts
