-- Keystrokes of each stored key row.
SELECT id, "hitCount" + "missCount" AS keystrokes FROM key_log
