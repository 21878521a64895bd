WITH ips AS (
    SELECT *, split_part(line, ' ', 1) AS ip,
           try_strptime(regexp_extract(line, '\[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000\]', 1), '%d/%b/%Y:%H:%M:%S') AS event_time
    FROM access_log WHERE line IS NOT NULL
), hours AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start FROM ips WHERE event_time IS NOT NULL
)
SELECT ip, hour_start, count(*) AS hits FROM hours GROUP BY ip, hour_start;
