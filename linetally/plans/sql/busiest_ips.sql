WITH ips AS (
    SELECT *, split_part(line, ' ', 1) AS ip FROM access_log WHERE line IS NOT NULL
)
SELECT count(*) AS cnt, ip FROM ips GROUP BY ip ORDER BY cnt DESC, ip LIMIT 10;
