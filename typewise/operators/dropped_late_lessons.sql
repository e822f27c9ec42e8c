-- Lessons of the newest export at or before the mark that were never stored.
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
)
SELECT e.user_id, e."timeStamp", count(*) AS export_rows
FROM lesson_exports e
JOIN newest n ON e.user_id = n.user_id AND e.export_id = n.export_id
JOIN marks m ON e.user_id = m.user_id
WHERE e."timeStamp" IS NOT NULL AND e."timeStamp" <= m.mark
  AND NOT EXISTS (SELECT 1 FROM lesson_log l WHERE l.user_id = e.user_id AND l."timeStamp" = e."timeStamp")
GROUP BY e.user_id, e."timeStamp"
