-- Each code point text of the exports with its number and key.
WITH entries AS (
    SELECT export_id, user_id, "timeStamp", unnest(histogram) AS h FROM lesson_exports
),
decoded AS (
    SELECT export_id, user_id, "timeStamp", h."codePoint" AS code_point_text,
           CASE WHEN regexp_full_match(h."codePoint", '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(h."codePoint", '\.0+$', '') AS BIGINT) END AS "codePoint",
           h."hitCount" AS "hitCount", h."missCount" AS "missCount", h."timeToType" AS "timeToType"
    FROM entries
),
keyed AS (
    SELECT *, CASE WHEN "codePoint" BETWEEN 0 AND 1114111 AND NOT ("codePoint" BETWEEN 55296 AND 57343) THEN chr(CAST("codePoint" AS INTEGER)) END AS key FROM decoded
)
SELECT DISTINCT code_point_text, "codePoint", key FROM keyed WHERE code_point_text IS NOT NULL
