-- Key rows with at least one miss.
SELECT * FROM key_log WHERE "missCount" > 0
