-- The lesson store after the incremental import's append.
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
all_lessons AS (
    SELECT user_id, "timeStamp", layout, "textType", length, time_ms, errors, speed FROM lesson_log
    UNION ALL
    SELECT * FROM new_lessons
)
SELECT * FROM all_lessons
