WITH fields AS (
    SELECT DISTINCT file_name, line_no, string_split(rtrim(line, chr(9)), chr(9)) AS parts FROM search_log WHERE line IS NOT NULL
), counts AS (
    SELECT replace(replace(parts[3], '[', ''), ']', '') AS query, count(*) AS cnt FROM fields WHERE len(parts) >= 3 GROUP BY 1
), typed AS (
    SELECT query[:n] AS typed, query, cnt FROM counts, (SELECT unnest(range(1, 21)) AS n) WHERE n <= length(query)
)
SELECT *, CAST(row_number() OVER (PARTITION BY typed ORDER BY cnt DESC, query) AS INTEGER) AS position FROM typed QUALIFY position <= 10;
