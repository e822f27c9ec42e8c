-- Typists with lessons that ran at the same time, by comparing each two lessons of a typist.
WITH content AS (
    SELECT DISTINCT user_id, "timeStamp", layout, "textType", length, time_ms, errors, speed FROM lesson_log
),
runs AS (
    SELECT row_number() OVER () AS lesson, user_id, try_cast("timeStamp" AS TIMESTAMPTZ) AS begins, try_cast("timeStamp" AS TIMESTAMPTZ) + to_milliseconds(time_ms) AS ends
    FROM content
    WHERE try_cast("timeStamp" AS TIMESTAMPTZ) IS NOT NULL AND time_ms > 0
),
compared AS (
    SELECT a.lesson, a.user_id, a.begins,
           count(b.lesson) FILTER (WHERE b.lesson <> a.lesson) AS others,
           count(b.lesson) FILTER (WHERE b.begins <= a.begins) AS at_start
    FROM runs a JOIN runs b ON a.user_id = b.user_id AND b.begins < a.ends AND a.begins < b.ends
    GROUP BY a.lesson, a.user_id, a.begins
)
SELECT user_id, count(*) AS num_lessons,
       count(*) FILTER (WHERE others > 0) AS overlapping_lessons,
       max(at_start) AS max_at_once,
       min(begins) FILTER (WHERE at_start > 1) AS first_overlap
FROM compared
GROUP BY user_id
HAVING count(*) FILTER (WHERE others > 0) > 0
