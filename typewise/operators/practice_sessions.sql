-- Each typist's lessons grouped into sittings: no more than 30 minutes between two starts.
WITH placed AS (
    SELECT *, try_cast("timeStamp" AS TIMESTAMPTZ) AS moment, CASE WHEN isnan(speed) THEN NULL ELSE speed END / CAST(5.0 AS DOUBLE) AS wpm
    FROM lesson_log
    WHERE try_cast("timeStamp" AS TIMESTAMPTZ) IS NOT NULL
),
broken AS (
    SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) > INTERVAL 30 MINUTE, true) AS begins
    FROM placed
),
numbered AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY moment) AS session FROM broken
),
ends AS (
    SELECT *, min(moment) OVER (PARTITION BY user_id, session) AS session_start, max(moment) OVER (PARTITION BY user_id, session) AS session_end
    FROM numbered
)
SELECT user_id, session_start, session_end, count(*) AS num_lessons,
       CAST(coalesce(sum(time_ms), 0) AS BIGINT) AS total_time_ms,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS total_chars,
       CAST(coalesce(sum(errors), 0) AS BIGINT) AS total_errors,
       avg(wpm) AS avg_wpm,
       avg(wpm) FILTER (WHERE moment = session_start) AS first_wpm,
       avg(wpm) FILTER (WHERE moment = session_end) AS last_wpm,
       CASE WHEN sum(length) > 0 THEN coalesce(sum(errors), 0) / sum(length) END AS error_rate
FROM ends
GROUP BY user_id, session_start, session_end
