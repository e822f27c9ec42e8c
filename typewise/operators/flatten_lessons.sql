-- One stored-lesson row per export row.
SELECT export_id, user_id, "timeStamp", layout, "textType", length, time AS time_ms, errors, CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed FROM lesson_exports
