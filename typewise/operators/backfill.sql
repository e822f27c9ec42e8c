-- Rows each store gets from one backfill run.
SELECT 'lesson_log' AS "table", count(*) AS rows_appended FROM lesson_csv
UNION ALL
SELECT 'key_log', count(*) FROM key_csv
