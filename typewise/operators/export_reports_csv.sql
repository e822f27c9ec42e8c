-- The key report as written to and read back from CSV.
WITH totals AS (
    SELECT user_id, key,
           CAST(sum("hitCount" + "missCount") AS BIGINT) AS attempts,
           CAST(sum("missCount") AS BIGINT) AS errors,
           avg("timeToType_ms") AS avg_latency,
           max("timeStamp") AS last_timestamp
    FROM key_log
    WHERE key IS NOT NULL AND key <> ''
    GROUP BY user_id, key
),
ttke AS (
    SELECT user_id, key, min("timeToType_ms") AS ttke
    FROM key_log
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
)
SELECT user_id, key, attempts, errors, avg_latency, last_timestamp, ttke, miss_rate, weak_score FROM scored
