WITH ips AS (
    SELECT *, split_part(line, ' ', 1) AS ip FROM access_log WHERE line IS NOT NULL
)
SELECT count(DISTINCT ip) AS n_ips, count(*) AS n_lines FROM ips;
