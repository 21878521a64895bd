WITH search AS (
    SELECT *, len(string_split(rtrim(line, chr(9)), chr(9))) >= 3 AS ok, false AS skip FROM search_log
), pairs AS (
    SELECT * EXCLUDE (parts), len(parts) >= 2
           AND regexp_full_match(regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
           AND TRY_CAST(regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL
           AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL AS ok,
           false AS skip
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS parts FROM pair_lines)
), payments AS (
    SELECT * EXCLUDE (parts), len(parts) >= 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+')
           AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL AS ok, false AS skip
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS parts FROM payment_lines)
), scores AS (
    SELECT * EXCLUDE (rest), regexp_full_match(rest, '[+-]?[0-9]+') AND TRY_CAST(rest AS INTEGER) IS NOT NULL AS ok,
           regexp_full_match(line, '[\x00-\x20]*') AS skip
    FROM (SELECT *, CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) END AS rest FROM score_lines)
), saved AS (
    SELECT * EXCLUDE (parts), len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
           AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL AS ok, false AS skip
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS parts FROM hit_counts)
), tagged AS (
    SELECT 'search_log' AS table_name, file_name, line_no, arrived_at, line, ok, skip FROM search
    UNION ALL SELECT 'pair_lines', file_name, line_no, arrived_at, line, ok, skip FROM pairs
    UNION ALL SELECT 'payment_lines', file_name, line_no, arrived_at, line, ok, skip FROM payments
    UNION ALL SELECT 'score_lines', file_name, line_no, arrived_at, line, ok, skip FROM scores
    UNION ALL SELECT 'hit_counts', file_name, line_no, arrived_at, line, ok, skip FROM saved
)
SELECT table_name, file_name, line_no, timezone('UTC', arrived_at) AS arrived_at, line FROM tagged
WHERE line IS NOT NULL AND NOT skip AND NOT coalesce(ok, false);
