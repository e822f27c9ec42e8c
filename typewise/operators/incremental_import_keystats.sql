-- Key rows the incremental import appends.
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
new_entries AS (
    SELECT user_id, "timeStamp", unnest(histogram) AS h FROM imported
),
new_keys AS (
    SELECT user_id, "timeStamp",
           CASE WHEN regexp_full_match(h."codePoint", '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(h."codePoint", '\.0+$', '') AS BIGINT) END AS "codePoint",
           h."hitCount" AS "hitCount", h."missCount" AS "missCount", h."timeToType" AS "timeToType_ms"
    FROM new_entries
),
new_keys_decoded AS (
    SELECT user_id, "timeStamp", "codePoint", CASE WHEN "codePoint" BETWEEN 0 AND 1114111 AND NOT ("codePoint" BETWEEN 55296 AND 57343) THEN chr(CAST("codePoint" AS INTEGER)) END AS key,
           "hitCount", "missCount", "timeToType_ms"
    FROM new_keys
)
SELECT * FROM new_keys_decoded
