WITH fields AS (
    SELECT DISTINCT file_name, line_no, string_split(rtrim(line, chr(9)), chr(9)) AS parts FROM search_log WHERE line IS NOT NULL
), searches AS (
    SELECT parts[2] AS user_id, replace(replace(parts[3], '[', ''), ']', '') AS query,
           TRY_CAST(split_part(file_name, '/', 2) AS DATE) + TRY_CAST(parts[1] AS TIME) AS t
    FROM fields WHERE len(parts) >= 3 AND regexp_full_match(parts[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), starts AS (
    SELECT *, coalesce(t > lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE, TRUE) AS starts FROM searches WHERE t IS NOT NULL
), sessions AS (
    SELECT *, count_if(starts) OVER (PARTITION BY user_id ORDER BY t) AS session FROM starts
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS searches, count(DISTINCT query) AS n_queries FROM sessions GROUP BY user_id, session;
