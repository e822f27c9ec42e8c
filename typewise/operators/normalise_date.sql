-- Each distinct day text of the stores with its calendar date, or NULL.
WITH days AS (
    SELECT substr("timeStamp", 1, 10) AS day FROM lesson_log
    UNION
    SELECT substr("timeStamp", 1, 10) AS day FROM key_log
)
SELECT day, CASE WHEN strftime(try_strptime(day, '%Y-%m-%d'), '%Y-%m-%d') = day THEN day END AS date
FROM days
WHERE day IS NOT NULL
