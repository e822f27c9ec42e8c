-- Retention and gain in speed of typists by the month in which they began.
WITH dated AS (
    SELECT user_id, substr("timeStamp", 1, 7) AS month, CASE WHEN isnan(speed) THEN NULL ELSE speed END / CAST(5.0 AS DOUBLE) AS wpm
    FROM lesson_log
    WHERE strftime(try_strptime(substr("timeStamp", 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr("timeStamp", 1, 10)
),
monthly AS (
    SELECT user_id, month, avg(wpm) AS wpm FROM dated GROUP BY user_id, month
),
began AS (
    SELECT user_id, min(month) AS cohort FROM monthly GROUP BY user_id
),
sizes AS (
    SELECT cohort, count(*) AS typists FROM began GROUP BY cohort
)
SELECT b.cohort, m.month,
       datediff('month', CAST(b.cohort || '-01' AS DATE), CAST(m.month || '-01' AS DATE)) AS months_since,
       any_value(s.typists) AS typists,
       count(*) AS active_typists,
       count(*) / any_value(s.typists) AS retention,
       avg(m.wpm) AS avg_wpm,
       avg(m.wpm - f.wpm) AS wpm_gain
FROM monthly m
JOIN began b ON b.user_id = m.user_id
JOIN sizes s ON s.cohort = b.cohort
JOIN monthly f ON f.user_id = m.user_id AND f.month = b.cohort
GROUP BY b.cohort, m.month
