-- Key totals with the least latency on misses attached.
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
)
SELECT user_id, key, attempts, errors, avg_latency, last_timestamp, ttke FROM summary
