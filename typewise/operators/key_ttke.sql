-- Per typist and valid key with a miss: least latency on misses.
WITH ttke AS (
    SELECT user_id, key, min("timeToType_ms") AS ttke
    FROM key_log
    WHERE key IS NOT NULL AND key <> '' AND "missCount" > 0
    GROUP BY user_id, key
)
SELECT user_id, key, ttke FROM ttke
