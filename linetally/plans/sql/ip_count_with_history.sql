WITH fields AS (
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS parts
    FROM hit_counts WHERE line IS NOT NULL
), good AS (
    SELECT *, parts[1] AS ip, TRY_CAST(parts[2] AS BIGINT) AS cnt FROM fields
    WHERE len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
), fresh AS (
    SELECT split_part(line, ' ', 1) AS ip, count(*) AS cnt FROM access_log WHERE line IS NOT NULL GROUP BY 1
)
SELECT ip, CAST(sum(cnt) AS BIGINT) AS cnt
FROM (SELECT ip, cnt FROM good UNION ALL SELECT ip, cnt FROM fresh) GROUP BY ip ORDER BY ip;
