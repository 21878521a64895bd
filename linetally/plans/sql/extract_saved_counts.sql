WITH fields AS (
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS parts
    FROM hit_counts WHERE line IS NOT NULL
), good AS (
    SELECT *, parts[1] AS ip, TRY_CAST(parts[2] AS BIGINT) AS cnt FROM fields
    WHERE len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
)
SELECT file_name, line_no, ip, cnt FROM good;
