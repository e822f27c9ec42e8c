-- Typed key rows from the key backfill lines; the key is the file's text.
SELECT user_id, "timeStamp", CASE WHEN regexp_full_match("codePoint", '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace("codePoint", '\.0+$', '') AS BIGINT) END AS "codePoint", key,
       CASE WHEN regexp_full_match("hitCount", '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace("hitCount", '\.0+$', '') AS BIGINT) END AS "hitCount", CASE WHEN regexp_full_match("missCount", '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace("missCount", '\.0+$', '') AS BIGINT) END AS "missCount",
       CASE WHEN regexp_full_match("timeToType_ms", '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace("timeToType_ms", '\.0+$', '') AS BIGINT) END AS "timeToType_ms"
FROM key_csv
