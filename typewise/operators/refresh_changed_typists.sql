-- The rebuilt key report of the typists the incremental import touched.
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
),
all_keys AS (
    SELECT user_id, "timeStamp", "codePoint", key, "hitCount", "missCount", "timeToType_ms" FROM key_log
    UNION ALL
    SELECT * FROM new_keys_decoded
),
totals AS (
    SELECT user_id, key,
           CAST(sum("hitCount" + "missCount") AS BIGINT) AS attempts,
           CAST(sum("missCount") AS BIGINT) AS errors,
           avg("timeToType_ms") AS avg_latency,
           max("timeStamp") AS last_timestamp
    FROM all_keys
    WHERE key IS NOT NULL AND key <> ''
    GROUP BY user_id, key
),
ttke AS (
    SELECT user_id, key, min("timeToType_ms") AS ttke
    FROM all_keys
    WHERE key IS NOT NULL AND key <> '' AND "missCount" > 0
    GROUP BY user_id, key
),
summary AS (
    SELECT t.*, x.ttke
    FROM totals t LEFT JOIN ttke x ON t.user_id = x.user_id AND t.key = x.key
),
imputed AS (
    SELECT *,
           CAST(CASE WHEN attempts > 0 THEN errors / attempts ELSE 0.0 END AS DOUBLE) AS miss_rate,
           coalesce(avg_latency, median(avg_latency) OVER (PARTITION BY user_id)) AS lat
    FROM summary
),
scaled AS (
    SELECT *, quantile_cont(lat, 0.95) OVER (PARTITION BY user_id) AS p95_raw
    FROM imputed
),
terms AS (
    SELECT *,
           CASE WHEN p95_raw <= 0 THEN CAST(1.0 AS DOUBLE) ELSE p95_raw END AS p95,
           CAST(CASE WHEN coalesce(attempts, 0) < 200 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS rarity_penalty
    FROM scaled
),
normed AS (
    SELECT *,
           CAST(CASE WHEN lat / p95 < 0 THEN 0.0 WHEN lat / p95 > 1 THEN 1.0 ELSE lat / p95 END AS DOUBLE) AS norm_latency,
           CAST(CASE WHEN miss_rate < 0 THEN 0.0 WHEN miss_rate > 1 THEN 1.0 ELSE miss_rate END AS DOUBLE) AS miss_clip
    FROM terms
),
scored AS (
    SELECT *, CAST(0.6 AS DOUBLE) * miss_clip + CAST(0.3 AS DOUBLE) * norm_latency + CAST(0.1 AS DOUBLE) * rarity_penalty AS weak_score
    FROM normed
),
touched AS (
    SELECT user_id FROM new_lessons UNION SELECT user_id FROM new_keys_decoded
)
SELECT user_id, key, attempts, errors, avg_latency, last_timestamp, ttke, miss_rate, weak_score FROM scored WHERE user_id IN (SELECT user_id FROM touched)
