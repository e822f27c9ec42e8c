-- Export rows of any export after the typist's stored mark.
WITH marks AS (SELECT user_id, max("timeStamp") AS mark FROM lesson_log GROUP BY user_id)
SELECT e.export_id, e.user_id, e."timeStamp", e.layout, e."textType", e.length, e.time AS time_ms, e.errors,
       CASE WHEN isnan(e.speed) THEN NULL ELSE e.speed END AS speed
FROM lesson_exports e LEFT JOIN marks m ON e.user_id = m.user_id
WHERE m.mark IS NULL OR e."timeStamp" > m.mark
