-- Lesson rows appended when every export file is imported in export order.
WITH files AS (
    SELECT user_id, export_id, max(exported_at) AS exported_at, max("timeStamp") AS max_ts
    FROM lesson_exports GROUP BY user_id, export_id
),
file_marks AS (
    SELECT user_id, export_id,
           max(max_ts) OVER (PARTITION BY user_id ORDER BY exported_at, export_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM files
),
marks AS (
    SELECT user_id, max("timeStamp") AS mark FROM lesson_log GROUP BY user_id
),
streamed AS (
    SELECT e.*,
           CASE WHEN m.mark IS NULL THEN f.earlier WHEN f.earlier IS NULL THEN m.mark
                ELSE greatest(m.mark, f.earlier) END AS file_mark
    FROM lesson_exports e
    JOIN file_marks f ON e.user_id = f.user_id AND e.export_id = f.export_id
    LEFT JOIN marks m ON e.user_id = m.user_id
),
appended AS (
    SELECT * FROM streamed WHERE file_mark IS NULL OR "timeStamp" > file_mark
)
SELECT user_id, "timeStamp", layout, "textType", length, time AS time_ms, errors, CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed FROM appended
