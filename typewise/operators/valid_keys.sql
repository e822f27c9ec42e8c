-- Key rows with a usable key.
SELECT * FROM key_log WHERE key IS NOT NULL AND key <> ''
