WITH ips AS (
    SELECT *, split_part(line, ' ', 1) AS ip FROM access_log WHERE line IS NOT NULL
)
SELECT ip, count(*) AS cnt FROM ips GROUP BY ip ORDER BY ip;
