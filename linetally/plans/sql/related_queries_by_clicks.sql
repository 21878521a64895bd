WITH fields AS (
    SELECT string_split(rtrim(line, chr(9)), chr(9)) AS parts FROM search_log WHERE line IS NOT NULL
), clicks AS (
    SELECT DISTINCT replace(replace(parts[3], '[', ''), ']', '') AS query, parts[5] AS url FROM fields WHERE len(parts) >= 5 AND parts[5] <> ''
), sizes AS (
    SELECT query, count(*) AS n FROM clicks GROUP BY query
), pairs AS (
    SELECT a.query, b.query AS related_query, count(*) AS shared_urls
    FROM clicks a JOIN clicks b ON a.url = b.url AND a.query <> b.query GROUP BY 1, 2
), rated AS (
    SELECT p.*, shared_urls / CAST(s.n + r.n - shared_urls AS DOUBLE) AS similarity
    FROM pairs p JOIN sizes s ON s.query = p.query JOIN sizes r ON r.query = p.related_query
)
SELECT *, CAST(row_number() OVER (PARTITION BY query ORDER BY similarity DESC, related_query) AS INTEGER) AS position
FROM rated QUALIFY position <= 10;
