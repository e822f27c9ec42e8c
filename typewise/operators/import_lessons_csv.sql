-- Typed lesson rows from the lesson backfill lines.
SELECT user_id, "timeStamp", layout, "textType",
       CASE WHEN regexp_full_match(length, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(length, '\.0+$', '') AS BIGINT) END AS length, CASE WHEN regexp_full_match(time_ms, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(time_ms, '\.0+$', '') AS BIGINT) END AS time_ms, CASE WHEN regexp_full_match(errors, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(errors, '\.0+$', '') AS BIGINT) END AS errors,
       CASE WHEN regexp_full_match(speed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(speed AS DOUBLE)) THEN TRY_CAST(speed AS DOUBLE) END AS speed
FROM lesson_csv
