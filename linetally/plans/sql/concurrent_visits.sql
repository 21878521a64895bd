WITH lines AS (
    SELECT DISTINCT file_name, line_no, line FROM access_log WHERE line IS NOT NULL
), timed AS (
    SELECT split_part(line, ' ', 1) AS ip,
           try_strptime(regexp_extract(line, '\[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000\]', 1), '%d/%b/%Y:%H:%M:%S') AS t
    FROM lines
), follows AS (
    SELECT ip, t, coalesce(lead(t) OVER (PARTITION BY ip ORDER BY t), t) AS next FROM timed WHERE t IS NOT NULL
), minutes AS (
    -- An address is there from each line to the next one, unless a longer pause lies between.
    SELECT DISTINCT ip, unnest(range(date_trunc('minute', t), CASE WHEN next <= t + INTERVAL 30 MINUTE THEN next ELSE t END + INTERVAL 1 MICROSECOND, INTERVAL 1 MINUTE)
        || [date_trunc('minute', CASE WHEN next <= t + INTERVAL 30 MINUTE THEN next ELSE t END)]) AS minute_start
    FROM follows
)
SELECT minute_start, count(*) AS visits FROM minutes GROUP BY minute_start;
