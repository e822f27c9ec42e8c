-- Each practised key ranked among all typists who practised it, by comparing each two of them.
WITH totals AS (
    SELECT user_id, key,
           CAST(sum("hitCount" + "missCount") AS BIGINT) AS attempts,
           sum("missCount") AS errors,
           avg("timeToType_ms") AS avg_latency
    FROM key_log
    WHERE key IS NOT NULL AND key <> ''
    GROUP BY user_id, key
),
kept AS (
    SELECT user_id, key, attempts, CAST(errors / attempts AS DOUBLE) AS miss_rate, avg_latency
    FROM totals
    WHERE attempts >= 200
)
SELECT a.user_id, a.key, a.attempts, a.miss_rate, a.avg_latency,
       (SELECT count(*) FROM kept b WHERE b.key = a.key) AS typists,
       (SELECT count(*) FILTER (WHERE b.miss_rate < a.miss_rate) / nullif(count(*), 0)
        FROM kept b WHERE b.key = a.key AND b.user_id <> a.user_id) AS miss_rank,
       (SELECT CASE WHEN a.avg_latency IS NOT NULL THEN count(*) FILTER (WHERE b.avg_latency < a.avg_latency) / nullif(count(b.avg_latency), 0) END
        FROM kept b WHERE b.key = a.key AND b.user_id <> a.user_id) AS latency_rank
FROM kept a
