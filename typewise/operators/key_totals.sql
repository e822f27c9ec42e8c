-- Per typist and valid key: attempts, misses, mean latency, last timestamp.
WITH totals AS (
    SELECT user_id, key,
           CAST(sum("hitCount" + "missCount") AS BIGINT) AS attempts,
           CAST(sum("missCount") AS BIGINT) AS errors,
           avg("timeToType_ms") AS avg_latency,
           max("timeStamp") AS last_timestamp
    FROM key_log
    WHERE key IS NOT NULL AND key <> ''
    GROUP BY user_id, key
)
SELECT user_id, key, attempts, errors, avg_latency, last_timestamp FROM totals
