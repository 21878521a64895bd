WITH ips AS (
    SELECT *, split_part(line, ' ', 1) AS ip FROM access_log WHERE line IS NOT NULL
)
SELECT file_name, line_no, timezone('UTC', arrived_at) AS arrived_at, ip FROM ips;
