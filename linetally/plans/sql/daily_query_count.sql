WITH fields AS (
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS parts
    FROM search_log WHERE line IS NOT NULL
), good AS (
    SELECT *, replace(replace(parts[3], '[', ''), ']', '') AS query
    FROM fields WHERE len(parts) >= 3
)
SELECT CAST(split_part(file_name, '/', 2) AS DATE) AS day, query, count(*) AS cnt FROM good GROUP BY 1, 2 ORDER BY 1, 2;
