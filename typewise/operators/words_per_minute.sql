-- Words per minute of each stored lesson.
SELECT id, CASE WHEN isnan(speed) THEN NULL ELSE speed END / CAST(5.0 AS DOUBLE) AS wpm FROM lesson_log
