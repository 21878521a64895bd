WITH fields AS (
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS parts
    FROM search_log WHERE line IS NOT NULL
), good AS (
    SELECT *, replace(replace(parts[3], '[', ''), ']', '') AS query
    FROM fields WHERE len(parts) >= 3
), counts AS (SELECT query, count(*) AS cnt FROM good GROUP BY query)
SELECT string_agg(query, ',' ORDER BY query) AS queries, cnt FROM counts GROUP BY cnt ORDER BY cnt DESC;
