WITH ips AS (
    SELECT *, split_part(line, ' ', 1) AS ip FROM access_log WHERE line IS NOT NULL
), counts AS (SELECT ip, count(*) AS cnt FROM ips GROUP BY ip)
SELECT cnt, count(*) AS n_ips, list(ip ORDER BY ip) AS ips FROM counts GROUP BY cnt ORDER BY cnt DESC;
