-- Per typist and valid key: mergeable totals of the key rows.
SELECT user_id, key,
       CAST(sum("hitCount" + "missCount") AS BIGINT) AS attempts,
       CAST(sum("missCount") AS BIGINT) AS errors,
       CAST(sum("timeToType_ms") AS BIGINT) AS latency_sum,
       count("timeToType_ms") AS latency_count,
       max("timeStamp") AS last_timestamp,
       min(CASE WHEN "missCount" > 0 THEN "timeToType_ms" END) AS ttke
FROM key_log
WHERE key IS NOT NULL AND key <> ''
GROUP BY user_id, key
