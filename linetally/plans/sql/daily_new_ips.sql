WITH days AS (
    SELECT DISTINCT TRY_CAST(split_part(file_name, '/', 2) AS DATE) AS day, split_part(line, ' ', 1) AS ip FROM access_log WHERE line IS NOT NULL
), seen AS (
    SELECT *, day = min(day) OVER (PARTITION BY ip) AS new FROM days WHERE day IS NOT NULL
)
SELECT day, count(*) AS ips, count_if(new) AS new_ips FROM seen GROUP BY day;
